"""Estimate the elasticity of each ad's clicks with respect to spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.reports.facts import filter_usd_spend
from adloom.schemas import AD_KEY


def fit_response_curves(unified: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit a least squares regression of log clicks on log spend per ad. A slope below 1 means diminishing returns.

    The fit needs only moments, which support partial aggregation, so an ad's data points are never collected.
    """
    log_clicks = F.log("clicks")
    log_spend = F.log("spend")
    clicks_vary = F.min("clicks") < F.max("clicks")
    return (
        filter_usd_spend(unified)
        .filter((F.col("spend") > 0) & (F.col("clicks") > 0))
        .groupBy(*AD_KEY)
        .agg(
            F.count("*").alias("points"),
            F.regr_intercept(log_clicks, log_spend).alias("intercept"),
            F.when(clicks_vary, F.regr_slope(log_clicks, log_spend))
            .otherwise(0.0)
            .alias("elasticity"),
            F.when(clicks_vary, F.regr_r2(log_clicks, log_spend)).alias("r_squared"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
        .filter((F.col("points") >= min_points) & F.col("spend_varies"))
        .drop("spend_varies")
    )
