"""Report jobs that read from a staging table directory or the star schema of a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from adloom.operators.events import get_state_updates
from adloom.operators.star import read_facts
from adloom.reports import lifecycle, sketches, spend, summary
from adloom.runtime import repartition_if_small
from adloom.schemas import TOPIC_MESSAGES
from adloom.sources.warehouse import Warehouse


def views_by_platform_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: video views by platform and device, in display order."""
    return summary.views_by_platform_device(_staged(spark, data_dir))


def platform_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count, impressions, video views and spend per platform, ranked by spend."""
    return summary.platform_scorecard(_staged(spark, data_dir))


def clicks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum clicks by calendar year and month, in chronological order."""
    return summary.clicks_by_month(_staged(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by day, month, year and grand total, with exact distinct ad counts at every level."""
    return summary.calendar_rollup(_staged(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR, CPC and CPM for every combination of platform, device and lifecycle status."""
    return summary.kpi_cube(_staged(spark, data_dir))


def daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each platform's clicks by day of week and hour, with one column per device."""
    return summary.daypart_profile(_staged(spark, data_dir))


def top_ads_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ads by spend per platform and month, with their previous month's rank."""
    return spend.top_ads_by_month(_staged(spark, data_dir))


def rolling_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day and cumulative spend per ad and day, filling in missing dates."""
    return spend.compute_rolling_spend(_staged(spark, data_dir))


def weekly_platform_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each platform's week-over-week spend change by ads that started, stopped or continued."""
    return spend.compute_weekly_change(_staged(spark, data_dir))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each ad's daily spend."""
    return spend.detect_anomalies(_staged(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ads by spend and compute their cumulative share of the total (Pareto analysis)."""
    return spend.compute_concentration(_staged(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each platform's budget in proportion to clicks, capping each ad at twice its spend."""
    return spend.reallocate_budgets(_staged(spark, data_dir))


def lifecycle_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``dim_ad_lifecycle`` with the SCD Type 2 history of each ad's lifecycle status."""
    return Warehouse(spark, out_dir).replace(
        "dim_ad_lifecycle", lifecycle.build_status_history(_staged(spark, data_dir))
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long reporting gaps for ads that were last seen as active."""
    return lifecycle.delivery_gaps(_staged(spark, data_dir))


def ad_fatigue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ad retention and CTR decay by launch-week cohort."""
    return lifecycle.build_fatigue_cohorts(_staged(spark, data_dir))


def spend_by_announced_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute spend to the status last published on the lifecycle topic, to detect spend while paused."""
    messages = repartition_if_small(Warehouse(spark, data_dir).read(TOPIC_MESSAGES))
    return lifecycle.spend_by_announced_status(
        _staged(spark, data_dir), get_state_updates(messages)
    )


def approx_active_ads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily theta sketches and use only those to estimate distinct ads per day, week and month."""
    daily_sketches = sketches.build_daily_ad_sketches(_staged(spark, data_dir))
    return sketches.estimate_active_ads(
        Warehouse(spark, out_dir).replace("daily_ad_sketches", daily_sketches)
    )


def approx_cpc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hourly cost per click for each platform and device."""
    return sketches.estimate_cpc_quantiles(_staged(spark, data_dir))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_facts(Warehouse(spark, data_dir))
