"""Data quality audits for the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from adloom.functions import labels
from adloom.functions.numbers import sum_money, safe_divide, total, usd_spend
from adloom.functions.text import quoted, trim
from adloom.functions.times import interval_to_units
from adloom.operators.full_rules import with_quarantine_reason
from adloom.operators.roles import map_feed_columns, with_clock_time
from adloom.operators.scans import union_all
from adloom.operators.zones import with_utc_time
from adloom.schemas import (
    AD_KEY,
    ADS_QUARANTINE,
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    MONEY_TOTAL_TYPE,
    UNIFIED_ADS,
)
from adloom.sources.feeds import Feed
from adloom.sources.literals import create_literal_df


def status_domains(feeds: Sequence[Feed]) -> DataFrame:
    """Count rows per target table (unified or quarantine) and normalized status, flagging unexpected statuses."""
    table_name = F.when(F.isnull("reason"), UNIFIED_ADS).otherwise(ADS_QUARANTINE)
    is_expected = F.when(
        F.col("table_name") == UNIFIED_ADS,
        labels.is_one_of("pipeline_status", labels.HEALTHY_STATUSES),
    ).otherwise(labels.is_quarantine_code("pipeline_status"))
    return (
        with_quarantine_reason(map_feed_columns(feeds))
        .groupBy(
            table_name.alias("table_name"), F.col("pipeline_status").alias("spelling")
        )
        .count()
        .groupBy(
            "table_name", labels.normalize_status("spelling").alias("pipeline_status")
        )
        .agg(F.sum("count").alias("row_count"), F.count("spelling").alias("spellings"))
        .withColumn("is_expected", is_expected)
    )


def quarantine_losses(conformed_df: DataFrame) -> DataFrame:
    """Summarize quarantined rows and their lost count metrics per platform and UTC day.

    A row is covered, and not counted as lost, if an accepted row has the same ad, timestamp and device.
    """
    is_quarantined = F.isnotnull("reason")
    is_covered = F.col("is_covered")
    return (
        conformed_df.groupBy(*AD_KEY, "timestamp_utc", "device_type")
        .agg(
            F.count_if(is_quarantined).alias("rows"),
            F.bool_or(~is_quarantined).alias("is_covered"),
            *(
                F.try_sum(F.when(is_quarantined, F.col(name))).alias(name)
                for name in COUNT_COLUMNS
            ),
        )
        .filter(F.col("rows") > 0)
        .groupBy("platform", F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.sum("rows").alias("quarantined_rows"),
            total(F.when(is_covered, F.col("rows"))).alias("covered_rows"),
            *(
                total(F.when(~is_covered, F.col(name))).alias(f"lost_{name}")
                for name in COUNT_COLUMNS
            ),
        )
    )


def summarize_timezone_conversions(feeds: Sequence[Feed]) -> DataFrame:
    """Summarize UTC conversion outcomes and offset ranges per platform and raw time zone value."""
    offset = interval_to_units(
        F.col("clock_time") - F.col("timestamp_utc"), "minute"
    ).cast("int")
    return (
        with_utc_time(with_clock_time(map_feed_columns(feeds)))
        .groupBy("platform", "zone_text", F.col("zone_outcome").alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(offset).alias("min_offset"),
            F.max(offset).alias("max_offset"),
        )
    )


def profile_columns(feeds: Sequence[Feed]) -> DataFrame:
    """Compute each column's null, distinct and whitespace-padded counts, maximum length and numeric range.

    Each feed is scanned once and pre-aggregated to value counts before the shuffle.
    """
    text, count = F.col("text"), F.col("count")
    has_value = text.isNotNull() | F.isnotnull("number")
    stats_df = (
        union_all([_unpivot_feed(feed) for feed in feeds])
        .groupBy("platform", "place", "text", "number")
        .count()
        .groupBy("platform", "place")
        .agg(
            F.sum(count).alias("row_count"),
            total(F.when(~has_value, count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            total(F.when(trim(text) != text, count)).alias("padded_count"),
            F.max(F.length(text)).alias("max_length"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    fields = [
        (spec.platform, index, field)
        for spec, df in feeds
        for index, field in enumerate(df.schema)
    ]
    columns_df = create_literal_df(
        stats_df.sparkSession,
        platform=[platform for platform, _, _ in fields],
        place=[index for _, index, _ in fields],
        column_name=[field.name for _, _, field in fields],
        is_text=[not isinstance(field.dataType, NumericType) for _, _, field in fields],
    )
    return (
        columns_df.join(stats_df, ["platform", "place"], "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "padded_count"])
        .withColumn("padded_count", F.when(F.col("is_text"), F.col("padded_count")))
        .drop("place", "is_text")
    )


def _unpivot_feed(feed: Feed) -> DataFrame:
    """Unpivot a feed to one row per cell, with the value in ``text`` or ``number`` and column index in ``place``."""
    stack_args = [
        (
            f"{index}, string(NULL), try_cast({quoted(field.name)} AS {MONEY_TOTAL_TYPE})"
            if isinstance(field.dataType, NumericType)
            else f"{index}, string({quoted(field.name)}), CAST(NULL AS {MONEY_TOTAL_TYPE})"
        )
        for index, field in enumerate(feed.rows.schema)
    ]
    unpivoted_df = feed.rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, text, number)"
    )
    return unpivoted_df.withColumn("platform", F.lit(feed.spec.platform))


def audit_duplicates(feeds: Sequence[Feed]) -> DataFrame:
    """Count exact duplicates and keys (ad, time, device) with conflicting records in each feed."""
    return (
        union_all([_count_duplicates_by_key(feed) for feed in feeds])
        .groupBy("platform")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col("versions")).alias("extra_copies"),
            F.try_sum("extra_impressions").alias("extra_impressions"),
            F.count("*").alias("slots"),
            F.count_if(F.col("versions") > 1).alias("conflicting_slots"),
            F.max("versions").alias("max_versions"),
        )
    )


def _count_duplicates_by_key(feed: Feed) -> DataFrame:
    spec, df = feed
    key_columns = [
        quoted(name)
        for name in (spec.ad, spec.time, spec.hour, spec.device)
        if name in df.columns
    ]
    excess = F.try_multiply(quoted(spec.impressions), F.col("_copies") - 1)
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key_columns)
        .agg(
            F.sum("_copies").alias("rows"),
            F.count("*").alias("versions"),
            total(excess).alias("extra_impressions"),
        )
        .select(
            F.lit(spec.platform).alias("platform"),
            "rows",
            "versions",
            "extra_impressions",
        )
    )


def compute_daily_health(
    feeds: Sequence[Feed], lookback_days: int = 7, alert_factor: int = 2
) -> DataFrame:
    """Count data quality issues per platform and day, and flag quarantine rate spikes against a trailing window."""
    has_invalid_metrics = (F.least(*METRIC_COLUMNS) < 0) | (
        F.col("clicks") > F.col("impressions")
    )
    daily_df = (
        with_quarantine_reason(map_feed_columns(feeds))
        .groupBy("platform", F.to_date("clock_time").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("reason") == "status").alias("quarantined"),
            F.count_if(F.isnull("ad_id")).alias("no_ad"),
            F.count_if(
                F.isnull("impressions") | F.isnull("clicks") | F.isnull("spend")
            ).alias("incomplete"),
            F.count_if(has_invalid_metrics).alias("impossible"),
        )
    )
    trailing_window = (
        Window.partitionBy("platform")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_rows, prior_quarantined = (
        F.when(F.isnotnull("day"), F.sum(name).over(trailing_window)).cast(
            "decimal(19,0)"
        )
        for name in ("row_count", "quarantined")
    )
    alert = (
        F.col("quarantined") * prior_rows
        > prior_quarantined * F.col("row_count") * alert_factor
    )
    return daily_df.withColumns(
        {
            "quarantine_rate": safe_divide("quarantined", "row_count"),
            "prior_rate": safe_divide(prior_quarantined, prior_rows),
            "alert": F.coalesce(alert, F.lit(False)),
        }
    )


def device_alias_suggestions(feeds: Sequence[Feed], max_distance: int = 2) -> DataFrame:
    """Match unrecognized device values to the nearest alias by edit distance, suggesting a device for close matches."""
    candidates = (
        F.struct(
            F.levenshtein("spelling", F.lit(known_alias)).alias("distance"),
            F.lit(known_alias).alias("nearest"),
        )
        for known_alias in labels.DEVICE_ALIASES
    )
    is_close_match = (F.col("distance") <= max_distance) & (
        F.col("distance") < F.length("nearest")
    )
    return (
        map_feed_columns(feeds)
        .groupBy("platform", "device_type")
        .count()
        .groupBy(labels.normalize_device_text("device_type").alias("spelling"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("platform").alias("platforms"),
        )
        .filter(
            ~F.col("spelling").isin("", labels.UNKNOWN_DEVICE, *labels.DEVICE_ALIASES)
        )
        .withColumn("best", F.least(*candidates))
        .select("spelling", "row_count", "platforms", "best.nearest", "best.distance")
        .withColumn(
            "suggested_device",
            F.when(is_close_match, labels.normalize_device("nearest")),
        )
    )


def compare_rule_sets(full_rules_df: DataFrame, sql_rules_df: DataFrame) -> DataFrame:
    """Compare the two rule sets' row counts, USD spend and unknown device counts per platform and day."""
    is_full = F.col("is_full")
    is_unknown_device = F.col("device_type") == labels.UNKNOWN_DEVICE
    full_spend = sum_money(F.when(is_full, usd_spend()))
    sql_spend = sum_money(F.when(~is_full, usd_spend()))
    return (
        full_rules_df.withColumn("is_full", F.lit(True))
        .unionByName(sql_rules_df.withColumn("is_full", F.lit(False)))
        .groupBy("platform", F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.count_if(is_full).alias("full_rows"),
            F.count_if(~is_full).alias("sql_rows"),
            full_spend.alias("full_spend"),
            sql_spend.alias("sql_spend"),
            (full_spend - sql_spend)
            .try_cast(MONEY_TOTAL_TYPE)
            .alias("spend_difference"),
            F.count_if(is_full & is_unknown_device).alias("full_unknown_devices"),
            F.count_if(~is_full & is_unknown_device).alias("sql_unknown_devices"),
            F.count_if(~is_full & ~F.col("currency").eqNullSafe(labels.USD)).alias(
                "sql_unconverted"
            ),
        )
    )
