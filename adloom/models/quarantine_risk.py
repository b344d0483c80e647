"""Predict which raw reports get quarantined, using logistic regression on data quality features."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.times import is_before
from adloom.operators.full_rules import with_quarantine_reason
from adloom.operators.roles import map_feed_columns
from adloom.runtime import materialize
from adloom.sources.feeds import PLATFORMS, Feed
from adloom.sources.literals import create_literal_df

# All features have low cardinality, so any number of reports aggregates to a small weighted training set.
FEATURES = (
    "impressions IS NULL",
    "clicks IS NULL",
    "spend IS NULL",
    "least(impressions, clicks, spend, video_views) < 0",
    "clicks > impressions",
    "impressions > 2147483647",
    "ad_id IS NULL",
    "currency IS NULL",
    "floor(log10(impressions))",
    *(f"platform = '{platform}'" for platform in PLATFORMS[1:]),
)


def score_reports(feeds: Sequence[Feed], model_path: str, start: date) -> DataFrame:
    """Train on reports before ``start`` that have a status, and predict ``risk`` for the rest."""
    quarantined = F.when(F.isnotnull("pipeline_status"), F.isnotnull("reason"))
    reports = (
        with_quarantine_reason(map_feed_columns(feeds))
        .filter(F.isnotnull("clock_time"))
        .withColumn("quarantined", quarantined)
    )
    is_training = F.isnotnull("pipeline_status") & is_before("clock_time", start)
    train(reports.filter(is_training), model_path)
    return score(reports.filter(~is_training), model_path).select(
        "platform", "ad_id", "clock_time", "quarantined", "risk"
    )


def train(reports: DataFrame, model_path: str) -> None:
    """Fit and save the model. Expects rows from ``map_feed_columns`` with a ``quarantined`` label."""
    features = {f"feature_{index}": value for index, value in enumerate(_features())}
    weighted_samples = (
        reports.withColumns(features)
        .groupBy(*features, F.col("quarantined").cast("double").alias("label"))
        .count()
        .select(F.array(*features).alias("features"), "label", "count")
    )
    # An all-zero pseudo-observation of weight 0.5 per class keeps the fit defined when the data has only one class.
    zero_features = [0.0] * len(FEATURES)
    prior = create_literal_df(
        reports.sparkSession,
        features=[zero_features, zero_features],
        label=[0.0, 1.0],
        count=[0.5, 0.5],
    )
    training = materialize(
        weighted_samples.unionByName(prior).hint("rebalance")
    ).withColumn("features", array_to_vector("features"))
    LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
        training
    ).write().overwrite().save(model_path)


def score(reports: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``risk`` to rows from ``map_feed_columns``, using a column expression to avoid per-row vectors."""
    model = LogisticRegressionModel.load(model_path)
    log_odds = model.intercept + sum(
        value * float(weight) for value, weight in zip(_features(), model.coefficients)
    )
    return reports.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def _features() -> list[Column]:
    return [F.expr(f"coalesce(double({feature}), 0D)") for feature in FEATURES]
