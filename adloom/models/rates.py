"""Model per-impression rates, such as click and video view rates, as a product of smoothed factors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import normalize_device
from adloom.functions.numbers import total, sum_columns
from adloom.functions.times import is_before
from adloom.operators.lookups import join_lookup
from adloom.reports.facts import filter_timestamped
from adloom.runtime import materialize
from adloom.schemas import AD_KEY
from adloom.sources.warehouse import Warehouse


class RateModel:
    """Multiplicative model: rate = overall x platform x ad x device x hour, with one factor table per level.

    Each level's factor is the ratio of observed to expected events given the preceding levels, with
    ``PRIOR_EVENTS`` added to both (a gamma-Poisson estimate). Factors with little data shrink towards
    1, and unseen values get exactly 1. The facts are read once, and the factors are applied with
    ordinary joins, so the number of ads is not limited by one machine's memory.
    """

    LEVELS = {
        "platform": ["platform"],
        "ad": [*AD_KEY],
        "device": ["platform", "_device"],
        "hour": ["platform", "_hour"],
    }
    PRIOR_EVENTS = 20.0

    def __init__(self, warehouse: Warehouse, name: str):
        self.tables = warehouse.area(f"models/{name}")

    def fit(
        self, df: DataFrame, event_column: str, weight: Column | None = None
    ) -> None:
        """Fit the rate of ``event_column`` per impression on timestamped unified rows, and save the model."""
        weight = F.lit(1.0) if weight is None else weight
        observed = total("observed")
        expected = total("expected")
        weighted_columns = {
            "observed": weight * F.col(event_column),
            "expected": weight * F.col("impressions"),
        }
        groups = (
            _with_level_keys(df)
            .withColumns(weighted_columns)
            .groupBy(*AD_KEY, "_device", "_hour")
        )
        aggregates = materialize(groups.agg(*sum_columns(*weighted_columns)))
        overall = self.tables.replace(
            "overall",
            aggregates.agg(((observed + 0.5) / (expected + 1)).alias("factor")),
        )
        aggregates = aggregates.withColumn(
            "expected", F.col("expected") * overall.scalar()
        )
        for level, keys in self.LEVELS.items():
            factor = (observed + self.PRIOR_EVENTS) / (expected + self.PRIOR_EVENTS)
            factors = self.tables.replace(
                level, aggregates.groupBy(*keys).agg(factor.alias("factor"))
            )
            aggregates = _apply_factors(aggregates, "expected", factors, keys)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the saved model's ``rate`` to rows with a platform, ad id, timestamp and device."""
        scored = _with_level_keys(df).withColumn(
            "rate", self.tables.read("overall").scalar()
        )
        for level, keys in self.LEVELS.items():
            scored = _apply_factors(scored, "rate", self.tables.read(level), keys)
        return scored.select(*df.columns, "rate")


def _with_level_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_device": normalize_device("device_type"), "_hour": F.hour("timestamp_utc")}
    )


def _apply_factors(
    df: DataFrame, column: str, factors: DataFrame, join_keys: list[str]
) -> DataFrame:
    product = F.col(column) * F.coalesce("factor", F.lit(1.0))
    # Only the ad-level factor table grows with the data.
    joined = (
        join_lookup(df, factors, join_keys, "left")
        if "ad_id" in join_keys
        else df.join(factors, join_keys, "left")
    )
    return joined.withColumn(column, product).drop("factor")


def predict_click_rates(
    unified: DataFrame, model: RateModel, start: date, half_life_days: float = 14
) -> DataFrame:
    """Fit ``model`` on the facts before ``start`` and predict later click rates per ad, timestamp and device.

    Click rates decay over time, so a day's training weight halves every ``half_life_days``.
    """
    valid_facts = filter_timestamped(unified).filter(
        (F.col("impressions") > 0) & F.col("clicks").between(0, F.col("impressions"))
    )
    is_training = is_before("timestamp_utc", start)
    age_days = F.datediff(F.lit(start), F.to_date("timestamp_utc"))
    model.fit(
        valid_facts.filter(is_training),
        "clicks",
        weight=F.pow(0.5, age_days / half_life_days),
    )
    holdout_groups = valid_facts.filter(~is_training).groupBy(
        *AD_KEY, "timestamp_utc", "device_type"
    )
    holdout = holdout_groups.agg(*sum_columns("impressions", "clicks"))
    clipped_rate = F.greatest(F.least("rate", F.lit(1 - 1e-6)), F.lit(1e-9))
    return model.score(holdout).withColumn("predicted_rate", clipped_rate).drop("rate")


def estimate_video_views(
    unified: DataFrame, model: RateModel, start: date
) -> DataFrame:
    """Fit ``model`` on the non-null views before ``start`` and estimate views for all other rows.

    Impressions beyond the 32-bit range indicate a counter overflow, so those rows are excluded.
    """
    valid_facts = unified.filter(F.col("impressions").between(0, 2**31 - 1))
    is_training = F.isnotnull("video_views") & is_before("timestamp_utc", start)
    clipped_views = F.greatest(F.least("video_views", "impressions"), F.lit(0))
    model.fit(
        valid_facts.filter(is_training).withColumn("video_views", clipped_views),
        "video_views",
    )
    facts_to_score = valid_facts.filter(~is_training).select(
        *AD_KEY, "timestamp_utc", "device_type", "impressions", "video_views"
    )
    estimate = F.least("rate", F.lit(1.0)) * F.col("impressions")
    return (
        model.score(facts_to_score).withColumn("estimated_views", estimate).drop("rate")
    )
