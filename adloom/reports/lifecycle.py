"""Ad lifecycle reports: status history, delivery gaps, fatigue cohorts and spend by status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.numbers import (
    sum_money,
    safe_divide,
    total,
    sum_columns,
    usd_spend,
)
from adloom.functions.text import normalize_code
from adloom.functions.times import hours, week_start, interval_to_units
from adloom.operators.events import recency_sort_key
from adloom.operators.scans import asof_join
from adloom.reports.facts import get_lifecycle_reports, filter_timestamped
from adloom.schemas import AD_KEY


def build_status_history(unified_ads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of an ad's consecutive reports with the same status.

    Runs are merged within each day first and then across days, so the per-ad window processes
    only daily runs rather than every report.
    """
    observations = (
        get_lifecycle_reports(unified_ads)
        .groupBy(*AD_KEY, F.col("timestamp_utc").alias("valid_from"))
        .agg(
            F.min("lifecycle_status").alias("lifecycle_status"),
            F.lit(1).alias("observed_times"),
        )
    )
    daily_runs = _merge_runs(
        observations.withColumn("day", F.to_date("valid_from")), *AD_KEY, "day"
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*AD_KEY).orderBy("version"))
    return _merge_runs(daily_runs, *AD_KEY).select(
        *AD_KEY,
        "version",
        "lifecycle_status",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "observed_times",
    )


def _merge_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge consecutive runs with the same status within ``partition_cols`` and assign version numbers."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    is_new_version = (
        ~F.lag("lifecycle_status").over(window).eqNullSafe(F.col("lifecycle_status"))
    )
    return (
        runs.withColumn("starts_version", is_new_version)
        .withColumn("version", F.count_if("starts_version").over(window).cast("int"))
        .groupBy(*partition_cols, "version", "lifecycle_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("observed_times").alias("observed_times"),
        )
    )


def delivery_gaps(unified_ads: DataFrame) -> DataFrame:
    """Find reporting gaps longer than 24 hours that follow a report with ACTIVE status.

    Such a gap always spans midnight, so rows are first aggregated to the first and last timestamp per ad and day.
    """
    timestamp = F.col("timestamp_utc")
    daily_bounds = (
        filter_timestamped(unified_ads)
        .groupBy(*AD_KEY, F.to_date(timestamp).alias("day"))
        .agg(
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
            F.max(
                F.when(normalize_code("ad_lifecycle_status") == "ACTIVE", timestamp)
            ).alias("last_active"),
        )
    )
    gap = F.col("next_seen") - F.col("last_seen")
    return (
        daily_bounds.withColumn(
            "next_seen",
            F.lead("first_seen").over(Window.partitionBy(*AD_KEY).orderBy("day")),
        )
        .filter((F.col("last_active") == F.col("last_seen")) & (gap > hours(24)))
        .select(
            *AD_KEY,
            "last_seen",
            "next_seen",
            interval_to_units(gap, "minute").alias("gap_minutes"),
        )
    )


def build_fatigue_cohorts(unified_ads: DataFrame) -> DataFrame:
    """Compute active ad counts and CTR by platform, launch week and age in weeks."""
    has_ctr_inputs = F.isnotnull("impressions") & F.isnotnull("clicks")

    def get_launch_value(col_name: str) -> Column:
        return F.first(col_name).over(
            Window.partitionBy("platform", "launch_week").orderBy("age_weeks")
        )

    return (
        filter_timestamped(unified_ads)
        .groupBy(*AD_KEY, week_start("timestamp_utc").alias("week"))
        .agg(
            *(
                total(F.when(has_ctr_inputs, F.col(name))).alias(name)
                for name in ("impressions", "clicks")
            )
        )
        .withColumn("launch_week", F.min("week").over(Window.partitionBy(*AD_KEY)))
        .groupBy(
            "platform",
            "launch_week",
            (F.datediff("week", "launch_week") / 7).cast("int").alias("age_weeks"),
        )
        .agg(F.count("*").alias("active_ads"), *sum_columns("impressions", "clicks"))
        .withColumn("ctr", safe_divide("clicks", "impressions"))
        .select(
            "platform",
            "launch_week",
            "age_weeks",
            get_launch_value("active_ads").alias("cohort_ads"),
            "active_ads",
            "impressions",
            "clicks",
            "ctr",
            safe_divide("ctr", get_launch_value("ctr")).alias("ctr_index"),
        )
    )


def spend_by_announced_status(
    unified_ads: DataFrame, state_updates: DataFrame
) -> DataFrame:
    """Aggregate fact counts, spend and status mismatches by the ad id's published status as of each fact."""
    deduped_updates = state_updates.groupBy("ad_id", "event_time").agg(
        F.max(recency_sort_key())["lifecycle_status"].alias("announced_status")
    )
    fact_totals = (
        filter_timestamped(unified_ads)
        .groupBy(*AD_KEY, "timestamp_utc", "ad_lifecycle_status")
        .agg(F.count("*").alias("facts"), F.sum(usd_spend()).alias("spend_usd"))
    )
    is_status_mismatch = normalize_code("ad_lifecycle_status") != F.col(
        "announced_status"
    )
    return (
        asof_join(
            fact_totals, deduped_updates, ["ad_id"], "timestamp_utc", "event_time"
        )
        .groupBy("platform", "announced_status")
        .agg(
            F.sum("facts").alias("facts"),
            sum_money("spend_usd").alias("spend_usd"),
            total(F.when(is_status_mismatch, F.col("facts"))).alias("disagreeing"),
        )
    )
