"""Data quality audits for uploaded files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import ALLOWED_DEVICES, is_one_of
from adloom.functions.numbers import total
from adloom.operators.components import connected_components
from adloom.operators.lookups import join_lookup
from adloom.runtime import materialize
from adloom.sources.feeds import DEVICE_SPECS
from adloom.sources.literals import create_literal_df
from adloom.sources.uploads import (
    filter_first_parts,
    has_parts,
    filter_loadable,
    parse_uploads,
    with_path_columns,
)


def check_clean_feeds(df: DataFrame) -> DataFrame:
    """Check per upload folder that each expected cleaned feed exists, parses and has only allowed device types."""
    file_names = [f"{spec.clean_table}.csv" for spec in DEVICE_SPECS]
    group_cols = ("folder", "file_name", "unchecked")
    device_pos = F.array_position("header", "device_type").cast("int")
    devices = F.transform("records", lambda record: F.get(record, device_pos - 1))
    invalid_devices = F.filter(
        devices, lambda device: ~is_one_of(device, ALLOWED_DEVICES)
    )
    is_checked = F.col("unchecked").isNull()
    outcome = F.coalesce(
        "unchecked", F.when(F.count("rows") > 0, "bad_values").otherwise("passed")
    )
    results_df = (
        parse_uploads(df, [spec.clean_table for spec in DEVICE_SPECS])
        .withColumn(
            "unchecked",
            F.when(F.isnotnull("error"), "broken").when(device_pos == 0, "no_column"),
        )
        .select(
            *group_cols,
            F.posexplode_outer(F.when(is_checked, invalid_devices)).alias(
                "index", "value"
            ),
        )
        .groupBy(*group_cols, "value")
        .agg(F.nullif(F.count("index"), F.lit(0)).alias("rows"))
        .groupBy(*group_cols)
        .agg(
            outcome.alias("outcome"),
            F.when(is_checked, total("rows")).alias("bad_rows"),
            F.when(is_checked, F.count("rows")).alias("bad_kinds"),
        )
        .drop("unchecked")
    )
    expected_df = (
        with_path_columns(df)
        .select("folder")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(file_names)))
    )
    return expected_df.join(results_df, ["folder", "file_name"], "left").fillna(
        {"outcome": "absent"}
    )


def detect_header_drift(
    df: DataFrame, expected_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare each loadable upload's header with the expected columns for its table."""
    # One row per feed.
    schemas_df = create_literal_df(
        df.sparkSession, table_name=expected_columns, expected=expected_columns.values()
    )

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    files_df = filter_loadable(parse_uploads(df, list(expected_columns))).join(
        F.broadcast(schemas_df), "table_name"
    )
    return filter_first_parts(files_df).select(
        "file_path",
        "table_name",
        format_difference("expected", "header").alias("absent_columns"),
        format_difference("header", "expected").alias("extra_columns"),
        (
            F.array_intersect("header", "expected")
            != F.array_intersect("expected", "header")
        ).alias("reordered"),
        (F.col("header") == F.col("expected")).alias("matches"),
    )


def group_overlapping_files(df: DataFrame) -> DataFrame:
    """Group loadable uploads that share records, directly or transitively.

    Each file containing a record is linked to the first such file by path rather than pairwise, so a
    record in n files produces only n edges.
    """
    files_df = materialize(_hash_records(filter_loadable(parse_uploads(df))))
    records_df = files_df.select("file_path", F.explode("digests").alias("digest"))
    records_df = records_df.distinct() if has_parts(df) else records_df
    digests_df = records_df.groupBy("digest").agg(
        F.min("file_path").alias("first_path"), F.count("*").alias("files")
    )
    shared_df = join_lookup(records_df, digests_df.filter("files > 1"), ["digest"])
    edges_df = materialize(shared_df.groupBy("file_path", "first_path").count())
    components_df = connected_components(
        edges_df.select("file_path", "first_path")
    ).toDF("file_path", "group_path")
    members_df = (
        filter_first_parts(files_df)
        .select("file_path")
        .join(components_df, "file_path", "left")
        .join(
            edges_df.groupBy("file_path").agg(F.sum("count").alias("shared_records")),
            "file_path",
            "left",
        )
        .withColumn("group_path", F.coalesce("group_path", "file_path"))
    )
    group_sizes_df = components_df.groupBy("group_path").agg(
        (F.count("*") + 1).alias("group_files")
    )
    return (
        join_lookup(members_df, group_sizes_df, ["group_path"], "left")
        .select("file_path", "group_path", "group_files", "shared_records")
        .fillna({"group_files": 1, "shared_records": 0})
    )


def _hash_records(df: DataFrame) -> DataFrame:
    """Hash each distinct record per file part, using its table name and non-null fields sorted by column name."""

    def to_sorted_pairs(record: Column) -> Column:
        pairs = F.zip_with(
            "header",
            record,
            lambda name, value: F.when(value.isNotNull(), F.array(name, value)),
        )
        return F.sort_array(F.array_compact(pairs))

    def hash_pairs(pairs: Column) -> Column:
        return F.sha2(F.to_json(F.struct("table_name", pairs.alias("values"))), 224)

    non_empty_records = F.filter(
        F.transform("records", to_sorted_pairs), lambda pairs: F.array_size(pairs) > 0
    )
    return df.select(
        "file_path",
        "part",
        F.array_distinct(F.transform(non_empty_records, hash_pairs)).alias("digests"),
    )
