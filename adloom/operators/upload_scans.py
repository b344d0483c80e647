"""Read-only scans of uploaded CSV files: typed reads, schema inference and source table selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.csv_text import common_type, infer_type
from adloom.functions.numbers import (
    cut_count,
    is_number,
    micros_to_money,
    parse_number,
    to_money,
    sum_columns,
)
from adloom.functions.text import lookup_value
from adloom.functions.times import utc_time
from adloom.operators.roles import parse_metric
from adloom.schemas import COUNT_COLUMNS, METRIC_COLUMNS, UNIFIED_ADS, UNIFIED_COLUMNS
from adloom.sources.feeds import ALL_SPECS, Feed, FeedSpec
from adloom.sources.uploads import (
    has_parts,
    filter_loadable,
    parse_uploads,
    explode_records,
    with_path_columns,
)


def read_uploaded_feed(uploads: DataFrame, spec: FeedSpec) -> Feed:
    """Read one source's uploads as a feed of string columns."""
    files = parse_uploads(uploads, [spec.raw_table])
    return Feed(
        spec, explode_records(files, {name: name for name in spec.source_columns})
    )


def read_typed_records(
    uploads: DataFrame, specs: Sequence[FeedSpec] = ALL_SPECS
) -> DataFrame:
    """Read all feeds' uploads in one scan, with typed metrics and a ``bad_numbers`` count of non-numeric ones."""

    def lookup_by_feed(get_value: Callable[[FeedSpec], str | None]) -> Column:
        return lookup_value(
            "table_name", {spec.raw_table: get_value(spec) for spec in specs}
        )

    def get_metric_header(role: str) -> Column:
        return lookup_by_feed(lambda spec: spec.metric_columns[role])

    def to_spend(amount: Column) -> Column:
        return F.when(F.col("in_micros"), micros_to_money(amount)).otherwise(
            to_money(amount)
        )

    files = parse_uploads(uploads, [spec.raw_table for spec in specs]).withColumns(
        {
            "platform": lookup_by_feed(lambda spec: spec.platform),
            "in_micros": F.col("table_name").isin(
                [spec.raw_table for spec in specs if spec.spend_in_micros]
            ),
        }
    )
    headers = {"ad_id": lookup_by_feed(lambda spec: spec.ad), "ad_name": "ad_name"}
    headers |= {role: get_metric_header(role) for role in METRIC_COLUMNS}
    records = explode_records(
        files, headers, keep=["file_path", "record_no", "platform", "in_micros"]
    )
    metrics = {
        role: parse_metric(role, to_spend if role == "spend" else cut_count, missing=0)
        for role in METRIC_COLUMNS
    }
    invalid_count = sum(
        F.when(~is_number(role), 1).otherwise(0) for role in METRIC_COLUMNS
    )
    return records.withColumns({**metrics, "bad_numbers": invalid_count}).drop(
        "in_micros"
    )


def read_unified_exports(uploads: DataFrame) -> DataFrame:
    """Read uploaded exports of the unified table. ``is_old`` flags files without a ``video_views`` column."""
    files = parse_uploads(uploads, [UNIFIED_ADS]).withColumn(
        "is_old", ~F.array_contains("header", "video_views")
    )
    records = explode_records(
        files, {name: name for name in UNIFIED_COLUMNS}, keep=["file_path", "is_old"]
    )
    return records.withColumns(
        {
            "timestamp_utc": utc_time("timestamp_utc"),
            "spend": to_money(parse_number("spend")),
            **{name: cut_count(parse_number(name)) for name in COUNT_COLUMNS},
        }
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return one row per loadable file and column with its inferred type. Unsplit files need no shuffle."""
    part_types = infer_types_per_part(parse_uploads(uploads), "file_path")
    if not has_parts(uploads):
        return part_types
    by_column = part_types.groupBy("file_path", "position", "column_name")
    return by_column.agg(
        common_type("inferred_type").alias("inferred_type"),
        *sum_columns("value_count", "missing_count"),
    )


def infer_types_per_part(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return one row per loadable file part and column with its inferred type, value count and missing count."""

    def build_column_struct(name: Column, index: Column) -> Column:
        values = F.array_compact(
            F.transform("records", lambda record: F.get(record, index))
        )
        return F.struct(
            (index + 1).alias("position"),
            name.alias("column_name"),
            values.alias("values"),
        )

    value_count = F.array_size("values").cast("bigint")
    return (
        filter_loadable(parsed)
        .select(
            *keep,
            F.array_size("records").alias("size"),
            F.transform("header", build_column_struct).alias("columns"),
        )
        .select(*keep, "size", F.inline_outer("columns"))
        .select(
            *keep,
            "position",
            "column_name",
            infer_type(
                value_count, lambda predicate: F.forall("values", predicate)
            ).alias("inferred_type"),
            value_count.alias("value_count"),
            (F.col("size") - value_count).alias("missing_count"),
        )
    )


def preview_records(uploads: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records of each CSV file, with one row per record and header column.

    A file with no records to preview lists its columns as record 0. A malformed file yields one row at position 0.
    """
    is_malformed = F.col("broken")
    preview = F.slice("records", 1, (limit - F.col("records_before")).cast("int"))
    return (
        parse_uploads(uploads)
        .withColumn("broken", F.isnotnull("error"))
        .withColumn(
            "is_bare", is_malformed | (F.least("file_records", F.lit(limit)) <= 0)
        )
        .withColumn(
            "shown", F.when(~is_malformed & (F.col("records_before") < limit), preview)
        )
        .drop("records")
        .select("*", F.posexplode_outer("shown").alias("index", "record"))
        .filter(
            F.when(F.col("is_bare"), F.col("part") == 0).otherwise(F.isnotnull("index"))
        )
        .select(
            "*",
            F.posexplode_outer(F.when(~is_malformed, F.col("header"))).alias(
                "place", "column_name"
            ),
        )
        .select(
            "file_path",
            F.coalesce(F.col("records_before") + F.col("index") + 1, F.lit(0))
            .cast("int")
            .alias("record_no"),
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("position"),
            "column_name",
            F.get("record", F.col("place")).alias("value"),
            "broken",
        )
    )


def feed_sources(
    uploads: DataFrame, specs: Sequence[FeedSpec] = ALL_SPECS
) -> DataFrame:
    """Select the source table per folder and platform: cleaned if it has a loadable file, else raw, else null."""
    platform_tables = {
        spec.platform: (
            [spec.clean_table, spec.raw_table] if spec.device else [spec.raw_table]
        )
        for spec in specs
    }
    tables = [table for candidates in platform_tables.values() for table in candidates]
    files = filter_loadable(parse_uploads(uploads, tables))
    row_counts = (
        files.select("folder", "table_name", F.array_size("records").alias("size"))
        .unionByName(
            with_path_columns(uploads).select("folder"), allowMissingColumns=True
        )
        .groupBy("folder")
        .agg(
            *(
                F.sum(F.when(F.col("table_name") == table, F.col("size"))).alias(table)
                for table in tables
            )
        )
    )

    def select_source(platform: str, candidates: list[str]) -> Column:
        return F.struct(
            F.lit(platform).alias("platform"),
            F.coalesce(
                *(F.when(F.isnotnull(table), table) for table in candidates)
            ).alias("source_table"),
            F.coalesce(*candidates, F.lit(0)).alias("row_count"),
        )

    return row_counts.select(
        "folder",
        F.inline(
            F.array(*(select_source(*entry) for entry in platform_tables.items()))
        ),
    )
