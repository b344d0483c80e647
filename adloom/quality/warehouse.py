"""Post-load validation of warehouse tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.labels import ALLOWED_DEVICES, is_quarantine_code
from adloom.functions.numbers import sum_money, total, sum_columns
from adloom.operators.dimensions import Dimension
from adloom.operators.scans import union_all, with_row_number
from adloom.operators.star import FACT_TABLE, Star
from adloom.quality.staging import (
    count_violations,
    check_device_domain,
    count_duplicates,
)
from adloom.runtime import run_concurrently
from adloom.schemas import ADS_QUARANTINE, UNIFIED_ADS, UNIFIED_SCHEMA
from adloom.sources.feeds import PLATFORMS, Feed
from adloom.sources.literals import create_literal_df, empty_table
from adloom.sources.warehouse import Warehouse


def check_load(staged_df: DataFrame, star: Star) -> DataFrame:
    """Validate the stored star schema against its staging data and return one row per check."""
    is_fact = F.col("is_fact")
    joined_df = _join_dimensions(star, star.platform, star.time, star.device)
    facts_df = joined_df.withColumns(
        {"is_fact": F.lit(True), "is_faulty": _has_missing_dimension()}
    )
    source_df = staged_df.withColumns(
        {"is_fact": F.lit(False), "is_faulty": is_quarantine_code("pipeline_status")}
    )

    def totals_differ(value: Column) -> Column:
        return total(F.when(is_fact, value)) != total(F.when(~is_fact, value))

    platform_df = (
        source_df.unionByName(facts_df, allowMissingColumns=True)
        .groupBy("platform")
        .agg(
            F.count_if(~is_fact).alias("staging_rows"),
            F.count_if(is_fact).alias("fact_rows"),
            (F.count_if(~is_fact) - F.count_if(is_fact)).alias("rows_lost"),
            F.count_if(~is_fact & F.col("is_faulty")).alias("quarantine_leaks"),
            F.count_if(is_fact & F.col("is_faulty")).alias("unjoined_facts"),
            (
                totals_differ(F.lit(1))
                | totals_differ(F.col("spend"))
                | totals_differ(F.col("video_views"))
            )
            .cast("bigint")
            .alias("platform_totals_differ"),
        )
    )
    totals_df = platform_df.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in platform_df.columns[1:]
        )
    )
    devices_df = check_device_domain(staged_df).agg(
        F.count_if(~F.col("is_expected")).alias("unexpected_devices")
    )
    name = F.col("check_name")
    observed = F.col("observed")
    passed = (
        F.when(name == "staging_rows", True)
        .when(name == "fact_rows", observed > 0)
        .otherwise(observed == 0)
    )
    check_dfs = [
        df.unpivot([], None, "check_name", "observed") for df in (totals_df, devices_df)
    ]
    return union_all(check_dfs).withColumn("passed", passed)


def check_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Validate and reconcile the stored unified, quarantine and fact tables, scanning each once.

    Returns a row of totals for each table, for each of its statuses, platforms and devices, and for facts
    with no matching dimension row. Missing tables are treated as empty and missing columns as null.
    """
    spark, star = warehouse.spark, Star(warehouse)
    empty_df = empty_table(spark, UNIFIED_SCHEMA)
    tables = {
        name: warehouse.find(name) or empty_df for name in (UNIFIED_ADS, ADS_QUARANTINE)
    }
    tables[FACT_TABLE] = _join_dimensions(star, star.platform, star.time, star.device)
    combined_df = union_all(
        [
            empty_df,
            *(df.withColumn("table_name", F.lit(name)) for name, df in tables.items()),
        ],
        True,
    )

    table, check, value = map(F.col, ("table_name", "check_name", "value"))
    metrics = ("row_count", "spend", "video_views")
    aggregates = (
        total("row_count").alias("row_count"),
        sum_money("spend").alias("spend"),
        *sum_columns("video_views"),
    )
    map_entries = (
        "'status', pipeline_status, 'platform', platform, 'device', device_type"
    )
    check_map_sql = f"map('rows', NULL, 'unjoined', NULL, {map_entries})"
    required_df = create_literal_df(
        spark,
        table_name=[*tables, FACT_TABLE],
        check_name=["rows"] * len(tables) + ["unjoined"],
    )
    checks_df = (
        combined_df.withColumn("row_count", F.lit(1))
        .groupBy(
            table,
            "pipeline_status",
            "platform",
            "device_type",
            _has_missing_dimension().alias("is_unjoined"),
        )
        .agg(*aggregates)
        .select("*", F.explode(F.expr(check_map_sql)).alias("check_name", "value"))
        .filter((check != "unjoined") | (F.col("is_unjoined") & (table == FACT_TABLE)))
        .unionByName(required_df, allowMissingColumns=True)
        .groupBy(table, check, value)
        .agg(*aggregates)
    )
    sign = F.when(table == UNIFIED_ADS, 1).when(table == FACT_TABLE, -1)
    check_window = Window.partitionBy(check, value)
    totals_match = F.least(
        *(total(sign * F.col(name)).over(check_window) == 0 for name in metrics)
    )
    passed = (
        F.when(check == "rows", (table != FACT_TABLE) | (F.col("row_count") > 0))
        .when(check == "unjoined", F.col("row_count") == 0)
        .when(check == "status", is_quarantine_code(value) == (table == ADS_QUARANTINE))
        .when(check == "device", value.isNull() | value.isin(*ALLOWED_DEVICES))
        .otherwise((table == ADS_QUARANTINE) | totals_match)
    )
    return checks_df.withColumn("passed", passed)


def _has_missing_dimension() -> Column:
    return F.isnull("platform") | F.isnull("timestamp_utc") | F.isnull("device_type")


def count_key_violations(star: Star) -> DataFrame:
    """Count violations of the star schema's primary, unique and foreign keys, which Parquet does not enforce."""
    dimensions = (star.platform, star.time, star.account, star.status, star.device)
    dimension_violations = [
        count_violations(
            dimension.read(),
            {
                f"{dimension.key}_unique": count_duplicates(dimension.key),
                f"{dimension.member}_unique": count_duplicates(dimension.member),
                f"{dimension.member}_null": F.count_if(F.isnull(dimension.member)),
            },
        )
        for dimension in dimensions
    ]
    foreign_key_rules = {
        f"{dimension.key}_reference": F.count_if(
            F.isnotnull(dimension.key) & F.isnull(dimension.source)
        )
        for dimension in dimensions
    }
    fact_rules = {
        "fact_id_unique": count_duplicates("fact_id"),
        "ad_id_null": F.count_if(F.isnull("ad_id")),
    }
    fact_violations = [
        count_violations(star.facts(), fact_rules),
        count_violations(_join_dimensions(star, *dimensions), foreign_key_rules),
    ]
    return union_all(dimension_violations + fact_violations)


def _join_dimensions(star: Star, *dimensions: Dimension) -> DataFrame:
    """Left join the fact table to each of the given dimensions."""
    facts_df = star.facts()
    for dimension in dimensions:
        facts_df = facts_df.join(dimension.lookup(), dimension.key, "left")
    return facts_df


def get_latest_facts(star: Star, limit: int) -> DataFrame:
    """Return the latest facts that join to the platform, time and device dimensions, with those dimension values."""
    tie_breakers = ("platform_name", "ad_id", "device_type", "spend", "impressions")
    sort_order = [F.desc("timestamp_utc"), *map(F.asc_nulls_last, tie_breakers)]
    facts_df = (
        star.serving_view()
        .filter(F.isnotnull("device_type"))
        .withColumnRenamed("platform", "platform_name")
    )
    return with_row_number(
        facts_df.orderBy(*sort_order).limit(limit), *sort_order
    ).select(
        "position",
        "ad_id",
        "platform_name",
        "timestamp_utc",
        "device_type",
        "spend",
        "impressions",
    )


def reconcile_counts(feeds: Sequence[Feed], star: Star) -> DataFrame:
    """Return feed, staging, fact and quarantine row counts per platform, plus an ``all`` grand total."""
    warehouse = star.warehouse
    tables = {
        "raw_count": union_all(
            [df.select(F.lit(spec.platform).alias("platform")) for spec, df in feeds]
        ),
        "staging_count": warehouse.read(UNIFIED_ADS),
        "fact_count": star.facts().join(star.platform.lookup(), "platform_id"),
        "quarantine_count": warehouse.read(ADS_QUARANTINE),
    }
    tagged_df = union_all(
        [
            df.select("platform", F.lit(name).alias("counted_as"))
            for name, df in tables.items()
        ]
    )
    return (
        tagged_df.groupBy("platform", "counted_as")
        .count()
        .unionByName(
            create_literal_df(warehouse.spark, platform=PLATFORMS),
            allowMissingColumns=True,
        )
        .rollup("platform")
        .agg(
            *(
                total(F.when(F.col("counted_as") == name, F.col("count"))).alias(name)
                for name in tables
            )
        )
        .fillna({"platform": "all"})
        .withColumn("has_facts", F.col("fact_count") > 0)
    )


def describe_tables(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """List each table's columns and types using only file metadata. A missing table gets one row at position 0."""

    def describe_table(name: str) -> list[tuple]:
        df = warehouse.find(name)
        if df is None:
            return [(name, 0, None, None, False)]
        columns = enumerate(df.dtypes, start=1)
        return [
            (name, position, column, dtype.removesuffix("_ntz"), True)
            for position, (column, dtype) in columns
        ]

    descriptions = run_concurrently(
        warehouse.spark, (partial(describe_table, name) for name in table_names)
    )
    rows = [row for description in descriptions for row in description]
    columns = dict(
        zip(("table_name", "position", "column_name", "data_type", "found"), zip(*rows))
    )
    return create_literal_df(warehouse.spark, **columns).selectExpr(
        "table_name",
        "int(position)",
        "string(column_name)",
        "string(data_type)",
        "found",
    )
