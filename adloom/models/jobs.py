"""Jobs that run the models on a directory of tables. ``start`` is the first day excluded from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.models import (
    forecast,
    hours,
    outlook,
    quarantine_risk,
    rates,
    response,
    segments,
    traffic,
)
from adloom.operators.star import read_facts
from adloom.schemas import TRAFFIC_REVIEWS
from adloom.sources.feeds import find_feeds
from adloom.sources.warehouse import Warehouse


def click_rate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2024, 2, 15),
) -> DataFrame:
    """Train and save a click rate model by ad, device and hour, and score reports from ``start`` onwards."""
    model = rates.RateModel(Warehouse(spark, out_dir), "click_rate")
    return rates.predict_click_rates(_staged(spark, data_dir), model, start)


def impute_video_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2024, 2, 15),
) -> DataFrame:
    """Impute missing video views, and score a holdout period for evaluating the estimates."""
    model = rates.RateModel(Warehouse(spark, out_dir), "view_rate")
    return rates.estimate_video_views(_staged(spark, data_dir), model, start)


def quarantine_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2024, 4, 1),
) -> DataFrame:
    """Train and save a quarantine risk model, and score new reports and those without a status."""
    model_path = Warehouse(spark, out_dir).area("models/quarantine_risk").root
    return quarantine_risk.score_reports(
        find_feeds(Warehouse(spark, data_dir)), model_path, start
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 2, 27)
) -> DataFrame:
    """Forecast each active ad's daily spend for the coming week."""
    return forecast.forecast_spend(_staged(spark, data_dir), start)


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of clicks to spend for each ad to identify diminishing returns."""
    return response.fit_response_curves(_staged(spark, data_dir))


def hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hour-of-day effects on spend for each platform, controlling for the ad mix."""
    return hours.fit_hour_factors(_staged(spark, data_dir))


def ad_daypart_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads into five segments by their hourly spend profiles."""
    return segments.cluster_by_daypart(_staged(spark, data_dir))


def lifecycle_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project how many ads will be in each delivery state over the next 14 days."""
    return outlook.project_states(_staged(spark, data_dir))


def suspicious_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad and day for combinations of impressions, clicks, views and spend that suggest fraud."""
    return traffic.score_traffic(_staged(spark, data_dir))


def traffic_score_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate traffic scores against manual review labels to help choose the threshold for flagging an ad-day."""
    reviews = Warehouse(spark, data_dir).read(TRAFFIC_REVIEWS)
    return traffic.evaluate_thresholds(
        suspicious_traffic_scores(spark, data_dir), reviews
    )


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_facts(Warehouse(spark, data_dir))
