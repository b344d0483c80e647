"""Forecast next week's daily spend per ad."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.times import is_before
from adloom.reports.facts import aggregate_daily_spend
from adloom.runtime import broadcast_if_small, materialize
from adloom.schemas import AD_KEY

HORIZON_DAYS = 7
# All history is used, with weights that decay exponentially at these half-lives.
LEVEL_HALF_LIFE_DAYS = 3
WEEKDAY_HALF_LIFE_DAYS = 28
# Some ads stop each day, so expected spend decays slightly over the forecast horizon.
DAILY_SURVIVAL = 0.96
# Weekday factors use a prior of PRIOR_DAYS average ad-days and cap each day at MAX_DAY_INDEX times the ad's mean.
PRIOR_DAYS = 20
MAX_DAY_INDEX = 3.0


def forecast_spend(unified: DataFrame, start: date) -> DataFrame:
    """Forecast the week from ``start`` for each ad with spend in the previous week, using all earlier rows.

    The forecast is the ad's level times its platform's weekday factor. The level is a recency-weighted
    median, so it is robust to a single outlier day. Actual spend and the previous week's spend are
    included for comparison.
    """
    period_facts = unified.filter(
        is_before("timestamp_utc", start + timedelta(HORIZON_DAYS))
    )
    offset = F.col("offset")
    ads = materialize(
        aggregate_daily_spend(period_facts)
        .withColumn("offset", F.datediff("day", F.lit(start)))
        .groupBy(*AD_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(offset, "spend"))).alias(
                "spend_by_offset"
            ),
            F.min(offset).alias("first_offset"),
            F.max(F.when(offset < 0, offset)).alias("last_offset"),
        )
        .filter(F.isnotnull("last_offset"))
    )
    is_active = F.col("last_offset") >= -7

    def explode_days(
        first_offset: Column | int, last_offset: Column | int
    ) -> DataFrame:
        offsets = F.sequence(F.lit(first_offset), F.lit(last_offset))
        return ads.withColumn("offset", F.explode(offsets)).withColumn(
            "weekday", F.pmod(offset, 7)
        )

    def spend_at(day_offset: Column) -> Column:
        return F.coalesce(F.try_element_at("spend_by_offset", day_offset), F.lit(0))

    spend = F.greatest(spend_at(offset).cast("double"), F.lit(0.0))
    history_end = F.when(is_active, -1).otherwise(F.col("last_offset"))
    history = explode_days(F.col("first_offset"), history_end).withColumn(
        "spend", spend
    )
    factors = broadcast_if_small(_compute_weekday_factors(history))
    # Scale up the weights because percentile requires integer frequencies.
    recency_weight = F.ceil(2**30 * F.pow(2, offset / LEVEL_HALF_LIFE_DAYS))
    levels = (
        history.filter(is_active)
        .join(factors, ["platform", "weekday"])
        .groupBy(*AD_KEY)
        .agg(
            F.percentile(F.col("spend") / F.col("factor"), 0.5, recency_weight).alias(
                "level"
            )
        )
    )
    forecast = (
        F.col("level")
        * F.coalesce("factor", F.lit(1.0))
        * F.pow(DAILY_SURVIVAL, offset + 1)
    )
    return (
        explode_days(0, HORIZON_DAYS - 1)
        .join(levels, list(AD_KEY))
        .join(factors, ["platform", "weekday"], "left")
        .select(
            *AD_KEY,
            F.date_add(F.lit(start), offset).alias("day"),
            spend_at(offset).alias("actual_spend"),
            spend_at(offset - 7).alias("last_week_spend"),
            forecast.alias("forecast_spend"),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute weekday seasonality per platform, normalizing spend by each ad's mean so that ads are weighted equally."""
    spend_index = F.try_divide(
        "spend", F.avg("spend").over(Window.partitionBy(*AD_KEY))
    )
    weight = F.pow(2, F.col("offset") / WEEKDAY_HALF_LIFE_DAYS)
    smoothed_factor = (
        F.sum(weight * F.least("index", F.lit(MAX_DAY_INDEX))) + PRIOR_DAYS
    ) / (F.sum(weight) + PRIOR_DAYS)
    normalized = history.withColumn("index", F.coalesce(spend_index, F.lit(1.0)))
    return normalized.groupBy("platform", "weekday").agg(
        smoothed_factor.alias("factor")
    )
