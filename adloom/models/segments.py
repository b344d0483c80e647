"""Cluster ads into segments with similar hourly spend profiles."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.models.hours import HOURS_PER_DAY, to_hourly_array, aggregate_hourly_spend
from adloom.runtime import broadcast_if_small, cached, materialize, run_concurrently
from adloom.schemas import AD_KEY

PROFILES_PER_TASK = 50_000
MIN_TASKS = 8


def cluster_by_daypart(
    unified: DataFrame, segment_count: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster ads by their hourly spend shares, and add each ad's distance to its segment's centroid."""
    # Both operands are exact in whole micros, so ads with proportional spend get identical shares.
    profile = F.transform(
        to_hourly_array("spend"),
        lambda spend: safe_divide(spend * 10**6, F.col("spend") * 10**6),
    )
    ads = materialize(
        aggregate_hourly_spend(unified).select(
            *AD_KEY, "facts", profile.alias("profile")
        )
    )
    if ads.isEmpty():
        return ads.select(
            *AD_KEY, "facts", F.lit(1).alias("segment"), F.lit(0.0).alias("distance")
        )

    points = ads.withColumn("features", array_to_vector("profile"))
    model = _fit_kmeans(points, segment_count, seed)
    assignments = model.transform(points).select(
        *ads.columns, (F.col("prediction") + 1).alias("segment")
    )
    used_segments = {
        index + 1 for index, size in enumerate(model.summary.clusterSizes) if size
    }
    empty_segments = [
        segment
        for segment in range(1, segment_count + 1)
        if segment not in used_segments
    ]
    return fill_empty_segments(assignments, empty_segments).select(
        *AD_KEY, "facts", "segment", "distance"
    )


def fill_empty_segments(
    assignments: DataFrame, empty_segments: Iterable[int]
) -> DataFrame:
    """Fill each empty segment with the profile farthest from its centroid, and add every ad's ``distance``."""
    assignments = _with_centroid_distance(assignments)
    for segment in empty_segments:
        farthest = (
            assignments.filter(F.col("distance") > 1e-12)
            .orderBy(F.desc("distance"), *AD_KEY)
            .first()
        )
        if farthest is None:
            break
        updated_segment = F.when(
            F.col("profile") == F.lit(farthest.profile), segment
        ).otherwise(F.col("segment"))
        assignments = _with_centroid_distance(
            assignments.withColumn("segment", updated_segment)
        )
    return assignments


def _fit_kmeans(points: DataFrame, segment_count: int, seed: int) -> KMeansModel:
    """Fit k-means with two initialization modes and return the model with the lower training cost.

    k-means|| tends to pick outliers, while random initialization may miss a small cluster.
    """
    # The block solver fails if duplicate profiles leave fewer initial centroids than segments.
    make_kmeans = partial(
        KMeans, k=segment_count, seed=seed, maxIter=40, tol=5e-4, solver="row"
    )
    estimators = [make_kmeans(initMode="k-means||"), make_kmeans(initMode="random")]
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    partition_count = max(MIN_TASKS, math.ceil(points.count() / PROFILES_PER_TASK))
    with cached(
        points.repartition(partition_count, *AD_KEY).sortWithinPartitions(*AD_KEY)
    ) as training:
        models = run_concurrently(
            points.sparkSession,
            (partial(estimator.fit, training) for estimator in estimators),
        )
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroid = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean_share: F.pow(share - mean_share, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    centroids = assignments.groupBy("segment").agg(centroid.alias("mean"))
    return (
        assignments.join(broadcast_if_small(centroids), "segment")
        .withColumn("distance", distance)
        .drop("mean")
    )
