"""Approximate distinct counts and quantiles from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.functions.times import month_start, week_start
from adloom.reports.facts import filter_usd_spend, filter_timestamped
from adloom.schemas import AD_KEY

# A sketch keeps at most 2**14 hashes (128 KB): exact up to that many ads, with about 0.8% error beyond.
SKETCH_LOG_SIZE = 14
PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_daily_ad_sketches(unified_ads: DataFrame) -> DataFrame:
    """Compute the fact count and a theta sketch of ad keys per platform and day.

    Unlike HyperLogLog, a theta sketch gives an estimate that does not depend on row order.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*AD_KEY), SKETCH_LOG_SIZE)
    daily_groups = filter_timestamped(unified_ads).groupBy(
        "platform", F.to_date("timestamp_utc").alias("day")
    )
    return daily_groups.agg(F.count("*").alias("facts"), sketch.alias("sketch"))


def estimate_active_ads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ads per day, week and month from daily sketches, by platform and overall (null platform)."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
    }
    grain_map = F.create_map(
        *(
            expr
            for grain, start in period_starts.items()
            for expr in (F.lit(grain), start)
        )
    )
    approx_ad_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    )
    return (
        sketches.select(
            "platform",
            "facts",
            "sketch",
            F.explode(grain_map).alias("grain", "period_start"),
        )
        .withColumn("platform", F.explode(F.array("platform", F.lit(None))))
        .groupBy("platform", "grain", "period_start")
        .agg(F.sum("facts").alias("facts"), approx_ad_count.alias("ads"))
    )


def estimate_cpc_quantiles(unified_ads: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of row-level cost per click by platform and device."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        safe_divide("spend", "clicks"), fractions, QUANTILE_ACCURACY
    )
    return (
        filter_usd_spend(unified_ads)
        .filter(F.col("clicks") > 0)
        .groupBy("platform", "device_type")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("quantiles"),
        )
        .select(
            "platform",
            "device_type",
            "row_count",
            F.explode("quantiles").alias("percentile", "cpc"),
        )
        .select("platform", "device_type", "percentile", "row_count", "cpc")
    )
