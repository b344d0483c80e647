"""Estimate hour-of-day effects on spend."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_money, safe_divide
from adloom.reports.facts import aggregate_spend_per_ad
from adloom.runtime import materialize
from adloom.schemas import AD_KEY
from adloom.sources.literals import create_literal_df

HOURS_PER_DAY = 24
MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-4


def aggregate_hourly_spend(unified: DataFrame) -> DataFrame:
    """Aggregate rows with positive USD spend per ad into ``facts`` and ``spend`` totals and a per-hour ``hours`` map."""
    hourly_spend = aggregate_spend_per_ad(
        unified.where(F.col("spend") > 0), F.hour("timestamp_utc").alias("hour")
    )
    return hourly_spend.groupBy(*AD_KEY).agg(
        F.sum("facts").alias("facts"),
        sum_money("spend").alias("spend"),
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.struct("facts", "spend")))
        ).alias("hours"),
    )


def to_hourly_array(measure: str) -> Column:
    """Extract a measure from the ``hours`` map as a 24-element array, filling missing hours with 0."""
    all_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    return F.transform(
        all_hours,
        lambda hour: F.coalesce(F.try_element_at("hours", hour)[measure], F.lit(0)),
    )


def fit_hour_factors(unified: DataFrame) -> DataFrame:
    """Fit each row's spend as ad level x hour factor, matching the observed totals per ad and per hour.

    This is a Poisson regression with ad fixed effects. The levels have a closed form given the factors,
    which leaves 24 parameters per platform. Each Newton step aggregates a 24 x 24 matrix in one pass over
    the ads. Factors are normalized to a mean of 1 within each connected component of hours that share ads.
    """
    ads = materialize(
        aggregate_hourly_spend(unified).withColumn(
            "facts_by_hour", to_hourly_array("facts")
        )
    )
    expected_spend = F.col("cell.facts") * safe_divide("spend", "facts")
    initial_estimates = materialize(
        ads.select(
            "platform", "facts", "spend", F.explode("hours").alias("hour", "cell")
        )
        .groupBy("platform", "hour")
        .agg(
            F.sum("cell.facts").alias("facts"),
            sum_money("cell.spend").alias("spend"),
            safe_divide(F.sum("cell.spend"), F.sum(expected_spend)).alias("factor"),
        )
    )
    observed_spend, factors = {}, {}
    for row in initial_estimates.collect():
        observed_spend.setdefault(row.platform, np.zeros(HOURS_PER_DAY))[
            row.hour
        ] = row.spend
        factors.setdefault(row.platform, np.ones(HOURS_PER_DAY))[row.hour] = row.factor
    if not observed_spend:
        return initial_estimates

    counts = ads.select("platform", F.col("spend").cast("double"), "facts_by_hour")
    unconverged = set(observed_spend)
    for _ in range(MAX_NEWTON_STEPS):
        for platform, moments in _compute_share_moments(
            counts, {name: factors[name] for name in unconverged}
        ).items():
            factors[platform], step_range = _newton_step(
                factors[platform], observed_spend[platform], moments
            )
            if step_range < TOLERANCE:
                unconverged.remove(platform)
        if not unconverged:
            fitted = create_literal_df(
                ads.sparkSession, platform=factors, factors=factors.values()
            )
            return (
                initial_estimates.join(fitted, "platform")
                .withColumn("factor", F.get("factors", "hour"))
                .drop("factors")
            )
    raise ArithmeticError(f"The hour factors of {sorted(unconverged)} did not converge")


def _compute_share_moments(
    counts: DataFrame, factors: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Sum the spend-weighted outer products of each ad's fitted hourly shares, per platform."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for platform, ads in batch.groupby("platform"):
                weights = np.stack(ads["facts_by_hour"].to_numpy()) * factors[platform]
                shares = weights / weights.sum(axis=1, keepdims=True)
                sums[platform] = (
                    sums.get(platform, 0)
                    + (shares.T * ads["spend"].to_numpy()) @ shares
                )
        for platform, matrix in sums.items():
            yield pd.DataFrame(
                {
                    "platform": platform,
                    "cell": np.arange(matrix.size),
                    "value": matrix.ravel(),
                }
            )

    unconverged_counts = counts.where(F.col("platform").isin(*factors))
    partial_sums = unconverged_counts.mapInPandas(
        compute_partial_sums, "platform string, cell int, value double"
    )
    moments = {
        platform: np.zeros((HOURS_PER_DAY, HOURS_PER_DAY)) for platform in factors
    }
    for platform, cell, value in (
        partial_sums.groupBy("platform", "cell").sum("value").collect()
    ):
        moments[platform].flat[cell] = value
    return moments


def _newton_step(
    factors: np.ndarray, observed_spend: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, float]:
    """Take a damped Newton step and return the updated factors and the range of the undamped log-space step."""
    gradient = observed_spend - moments.sum(axis=1)
    adjacency = moments * (1 - np.eye(HOURS_PER_DAY))
    hessian = np.diag(adjacency.sum(axis=1)) - adjacency
    connected = np.linalg.matrix_power(
        (adjacency > 0) | np.eye(HOURS_PER_DAY, dtype=bool), HOURS_PER_DAY
    )
    # Each connected component is identifiable only up to scale, so fix its first hour as the reference.
    is_free = connected.argmax(axis=1) != np.arange(HOURS_PER_DAY)
    step = np.zeros(HOURS_PER_DAY)
    step[is_free] = np.linalg.solve(
        hessian[np.ix_(is_free, is_free)], gradient[is_free]
    )
    # This damping makes every step an improvement (Sun and Tran-Dinh, "Generalized self-concordant functions", 2019).
    step_range = float(np.ptp(step))
    updated_factors = factors * np.exp(
        step * (math.log1p(step_range) / step_range if step_range else 1)
    )
    return (
        updated_factors * connected.sum(axis=1) / (connected @ updated_factors),
        step_range,
    )
