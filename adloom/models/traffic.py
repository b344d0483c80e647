"""Score ad-days for metric anomalies that suggest invalid traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.numbers import (
    sum_money,
    safe_divide,
    total,
    sum_columns,
    usd_spend,
)
from adloom.reports.facts import filter_timestamped
from adloom.runtime import broadcast_if_small, materialize
from adloom.schemas import AD_KEY, COUNT_COLUMNS

MIN_AD_HISTORY_DAYS = 5
MIN_SPREAD = 0.05
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# The score of a day on which every report has impossible counts.
IMPOSSIBLE_SCORE = 10.0


def score_traffic(unified: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return one row per ad and UTC day with its totals, ``score``, ``main_signal`` and ``is_suspicious``.

    Four signals are ratios that invalid traffic inflates: ``click_rate`` (click farms), ``view_rate``
    (view bots), ``cheap_impressions`` (impressions per dollar: ad stuffing) and ``idle_impressions``
    (impressions per click). Each is a one-sided robust z-score against the ad's own median, or the
    platform median for new ads, adjusted for the sampling noise of small counts. The fifth,
    ``impossible_counts``, grows with the share of reports that have impossible counts. The score is
    the L2 norm of the five signals.
    """
    impressions, clicks, views = map(F.col, COUNT_COLUMNS)
    has_impossible_counts = (
        (F.least(*COUNT_COLUMNS) < 0)
        | (F.greatest(clicks, views) > impressions)
        | (impressions >= 2**31)
    )
    valid_impressions = F.when(impressions.between(1, 2**31 - 1), impressions)
    spend_cents = F.when(usd_spend() >= 0, usd_spend().cast("double") * 100)
    ratios = {
        "click_rate": (clicks, valid_impressions),
        "view_rate": (views, valid_impressions),
        "cheap_impressions": (valid_impressions, spend_cents),
        "idle_impressions": (valid_impressions, clicks),
    }
    ad_days = (
        filter_timestamped(unified)
        .groupBy(*AD_KEY, F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.count("*").alias("facts"),
            *sum_columns(*COUNT_COLUMNS),
            sum_money(usd_spend()).alias("spend_usd"),
            F.count_if(has_impossible_counts).alias("impossible_rows"),
            *(_log_ratio(*operands).alias(name) for name, operands in ratios.items()),
        )
    )
    output_columns = [name for name in ad_days.columns if name not in ratios]
    signals = {name: _positive_z_score(name) for name in ratios}
    signals["impossible_counts"] = IMPOSSIBLE_SCORE * F.sqrt(
        F.col("impossible_rows") / F.col("facts")
    )
    strongest_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in signals
        )
    )
    return (
        _with_baselines(ad_days, list(ratios))
        .withColumns(signals)
        .withColumn(
            "score", F.round(F.sqrt(sum(F.pow(name, 2) for name in signals)), 6)
        )
        .select(
            *output_columns,
            "score",
            F.when(F.col("score") > 0, strongest_signal["name"]).alias("main_signal"),
            (F.col("score") >= threshold).alias("is_suspicious"),
        )
    )


def evaluate_thresholds(
    scores: DataFrame, reviews: DataFrame, highest_threshold: int = 10
) -> DataFrame:
    """Count flagged ad-days at each integer threshold, and compute precision and recall on reviewed ad-days.

    An ad-day's label is its latest non-null review verdict. Suspicious days are reviewed more often, so the
    metrics have selection bias: they compare thresholds but do not estimate performance on all traffic.
    """
    latest_label = F.max_by("is_invalid", F.struct("reviewed_at", "review_id")).alias(
        "is_invalid"
    )
    labels = (
        reviews.filter(F.isnotnull("is_invalid"))
        .groupBy(*AD_KEY, "day")
        .agg(latest_label)
    )
    is_flagged = F.col("band") >= F.col("threshold")
    is_invalid = F.col("is_invalid")
    count_conditions = {
        "flagged_days": is_flagged,
        "confirmed": is_flagged & is_invalid,
        "false_alarms": is_flagged & ~is_invalid,
        "missed": ~is_flagged & is_invalid,
    }
    true_positives = F.col("confirmed")
    return (
        scores.join(labels, [*AD_KEY, "day"], "left")
        .groupBy(
            F.floor(F.least("score", F.lit(highest_threshold))).alias("band"),
            is_invalid,
        )
        .count()
        .withColumn(
            "threshold", F.explode(F.sequence(F.lit(0), F.lit(highest_threshold)))
        )
        .groupBy("threshold")
        .agg(
            *(
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn(
            "precision",
            safe_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "recall", safe_divide(true_positives, true_positives + F.col("missed"))
        )
    )


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    """Aggregate the log ratio of two counts and its sampling variance over rows where both are non-negative."""
    both_valid = (numerator >= 0) & (denominator >= 0)
    num_sum, denom_sum = (
        total(F.when(both_valid, count)) + 0.5 for count in (numerator, denominator)
    )
    return F.when(
        num_sum > 0.5,
        F.struct(
            F.log(num_sum / denom_sum).alias("value"),
            (1 / num_sum + 1 / denom_sum).alias("noise"),
        ),
    )


def _with_baselines(ad_days: DataFrame, ratio_names: list[str]) -> DataFrame:
    """Add each ratio's per-ad median, and its per-platform quartiles and within-ad median absolute deviation."""
    ad_window = Window.partitionBy(*AD_KEY)
    for name in ratio_names:
        has_history = F.count(name).over(ad_window) >= MIN_AD_HISTORY_DAYS
        ad_days = ad_days.withColumn(
            f"{name}_own",
            F.when(has_history, F.median(f"{name}.value").over(ad_window)),
        )
    ad_days = materialize(ad_days)
    statistics = []
    for name in ratio_names:
        value = F.col(f"{name}.value")
        statistics.append(
            F.percentile_approx(value, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
        )
        statistics.append(
            F.percentile_approx(F.abs(value - F.col(f"{name}_own")), 0.5).alias(
                f"{name}_deviation"
            )
        )
    return ad_days.join(
        broadcast_if_small(ad_days.groupBy("platform").agg(*statistics)), "platform"
    )


def _positive_z_score(name: str) -> Column:
    """Return the ratio's robust z-score against its baseline, or 0 if negative or null."""
    ad_median = F.col(f"{name}_own")
    quartiles = F.col(f"{name}_quartiles")
    deviation = F.when(ad_median.isNotNull(), F.col(f"{name}_deviation")).otherwise(
        (quartiles[2] - quartiles[0]) / 2
    )
    variance = F.pow(
        F.greatest(deviation * MAD_TO_SIGMA, F.lit(MIN_SPREAD)), 2
    ) + F.col(f"{name}.noise")
    return F.greatest(
        (F.col(f"{name}.value") - F.coalesce(ad_median, quartiles[1]))
        / F.sqrt(variance),
        F.lit(0.0),
    )
