"""Summary reports aggregated by platform, device and calendar period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import DEVICES, is_one_of
from adloom.functions.numbers import (
    sum_money,
    safe_divide,
    total,
    sum_columns,
    usd_spend,
)
from adloom.operators.scans import with_row_number
from adloom.reports.facts import filter_usd_spend, filter_timestamped
from adloom.schemas import AD_KEY, COUNT_COLUMNS


def views_by_platform_device(unified_ads: DataFrame) -> DataFrame:
    """Sum video views by platform and device, ordered by descending views within each platform."""
    views = (
        filter_timestamped(unified_ads)
        .groupBy("platform", "device_type")
        .agg(F.try_sum("video_views").alias("total_views"))
    )
    return with_row_number(
        views,
        "platform",
        F.desc_nulls_first("total_views"),
        F.asc_nulls_last("device_type"),
    )


def platform_scorecard(unified_ads: DataFrame) -> DataFrame:
    """Compute totals per platform, ranked by spend as stored. ``total_ads`` counts fact rows, not distinct ads."""
    platform_totals = (
        filter_timestamped(unified_ads)
        .groupBy(F.col("platform").alias("platform_name"))
        .agg(
            F.count("*").alias("total_ads"),
            F.try_sum("impressions").alias("total_impressions"),
            F.try_sum("video_views").alias("total_video_views"),
            F.try_sum("spend").alias("spend"),
        )
        .withColumn("total_spend_usd", F.col("spend").cast("decimal(28,2)"))
    )
    return with_row_number(
        platform_totals, F.desc_nulls_first("total_spend_usd"), "platform_name"
    )


def clicks_by_month(unified_ads: DataFrame) -> DataFrame:
    """Sum clicks for each calendar month that has data, in chronological order."""
    monthly_groups = filter_timestamped(unified_ads).groupBy(
        F.year("timestamp_utc").alias("year"), F.month("timestamp_utc").alias("month")
    )
    return with_row_number(
        monthly_groups.agg(F.try_sum("clicks").alias("total_clicks")), "year", "month"
    )


def calendar_rollup(unified_ads: DataFrame) -> DataFrame:
    """Compute totals and exact distinct ad counts per day, month, year and overall.

    Rolling up per ad first turns each distinct count into a plain count. The four grouping sets
    then expand only one row per ad and day instead of every fact row.
    """
    measures = [
        *sum_columns("facts", *COUNT_COLUMNS),
        sum_money("spend_usd").alias("spend_usd"),
    ]
    period_cols = ("year", "month", "day")
    level = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), "year")
        .when(F.isnull("day"), "month")
        .otherwise("day")
    )
    return (
        filter_timestamped(unified_ads)
        .withColumns({"facts": F.lit(1), "spend_usd": usd_spend()})
        .groupBy(*AD_KEY, F.to_date("timestamp_utc").alias("date"))
        .agg(*measures)
        .withColumns(
            {
                "year": F.year("date"),
                "month": F.month("date"),
                "day": F.dayofmonth("date"),
            }
        )
        .groupingSets(
            [(*AD_KEY, *period_cols[:depth]) for depth in range(4)],
            *AD_KEY,
            *period_cols,
        )
        .agg(*measures)
        .groupBy(*period_cols)
        .agg(F.count("*").alias("ads"), *measures)
        .select(
            level.alias("level"),
            *period_cols,
            "facts",
            "ads",
            *COUNT_COLUMNS,
            "spend_usd",
        )
    )


def kpi_cube(unified_ads: DataFrame) -> DataFrame:
    """Compute CTR, CPC and CPM for every combination of platform, device and lifecycle status.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: platform (4), device (2) and status (1).
    The cube runs on totals pre-aggregated at the finest grain rather than on raw fact rows.
    """
    dimensions = ("platform", "device_type", "ad_lifecycle_status")
    measures = [
        *sum_columns("facts", "impressions", "clicks"),
        sum_money("spend").alias("spend"),
    ]
    return (
        filter_timestamped(filter_usd_spend(unified_ads))
        .filter(F.isnotnull("impressions") & F.isnotnull("clicks"))
        .withColumn("facts", F.lit(1))
        .groupBy(*dimensions)
        .agg(*measures)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *measures)
        .select(
            "rolled_up",
            *dimensions,
            "facts",
            "impressions",
            "clicks",
            "spend",
            safe_divide("clicks", "impressions").alias("ctr"),
            safe_divide("spend", "clicks").alias("cpc"),
            safe_divide(F.col("spend") * 1000, "impressions").alias("cpm"),
        )
    )


def daypart_profile(unified_ads: DataFrame) -> DataFrame:
    """Aggregate each platform's clicks for all 168 hours of the week, with one column per device."""
    device_filters = {device: F.col("device_type") == device for device in DEVICES}
    device_filters["other"] = ~is_one_of("device_type", DEVICES)
    hour_of_week = F.col("hour_of_week")
    platform_profiles = (
        filter_timestamped(unified_ads)
        .groupBy(
            "platform",
            (F.weekday("timestamp_utc") * 24 + F.hour("timestamp_utc")).alias(
                "hour_of_week"
            ),
        )
        .agg(
            *sum_columns("clicks"),
            *(
                total(F.when(condition, F.col("clicks"))).alias(device)
                for device, condition in device_filters.items()
            ),
        )
        .groupBy("platform")
        .agg(
            F.map_from_entries(
                F.collect_list(
                    F.struct(hour_of_week, F.struct("clicks", *device_filters))
                )
            ).alias("cells"),
            F.try_sum("clicks").alias("all_clicks"),
        )
    )
    return (
        platform_profiles.withColumn(
            "hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
        )
        .withColumn("cell", F.try_element_at("cells", hour_of_week))
        .select("platform", "hour_of_week", "all_clicks", "cell.*")
        .fillna(0, ["clicks", *device_filters])
        .select(
            "platform",
            (hour_of_week / 24).cast("int").alias("day_of_week"),
            (hour_of_week % 24).alias("hour"),
            *device_filters,
            safe_divide("clicks", "all_clicks").alias("share"),
        )
    )
