"""Reporting and publishing from a previously loaded warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators import events
from adloom.operators.scans import union_all, with_row_number
from adloom.operators.star import Star
from adloom.runtime import materialize, repartition_if_small
from adloom.schemas import COUNT_COLUMNS, MONEY_TOTAL_TYPE, TOPICS
from adloom.sources.topics import Broker, FileBroker
from adloom.sources.warehouse import Warehouse

_GROUP_COLUMNS = ("platform", "device_type", "year", "month")
_MEASURES = ("row_count", *COUNT_COLUMNS, "spend")


def serve_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Build dashboard reports from the star schema in ``data_dir``, publish its facts, and add per-topic totals.

    The warehouse is not modified. If the star schema is missing, the job fails before publishing anything.
    Without a ``broker``, the topics are written as files in the output directory.
    """
    star = Star.open(Warehouse(spark, data_dir))
    facts = star.serving_view()
    reports = _build_dashboard_reports(facts)
    published = (broker or FileBroker(Warehouse(spark, out_dir))).publish(
        events.encode(repartition_if_small(facts)), TOPICS
    )
    topic_totals = _aggregate_measures(
        events.parse_published_messages(published).withColumn("row_count", F.lit(1)),
        F.col("topic").alias("report"),
    )
    combined = union_all(
        [*reports, topic_totals.withColumn("position", F.lit(1))], fill_missing=True
    )
    return combined.select("report", "position", *_GROUP_COLUMNS, *_MEASURES)


def _build_dashboard_reports(facts: DataFrame) -> list[DataFrame]:
    """Build the views-by-device, scorecard and monthly reports, all rolled up from one pass over the facts."""
    derived_cols = {
        "year": F.year("timestamp_utc"),
        "month": F.month("timestamp_utc"),
        "row_count": F.lit(1),
    }
    base_agg = materialize(
        _aggregate_measures(facts.withColumns(derived_cols), *_GROUP_COLUMNS)
    )
    by_device = _aggregate_measures(base_agg, "platform", "device_type")
    by_month = _aggregate_measures(base_agg, "year", "month")
    by_platform = _aggregate_measures(base_agg, "platform").withColumn(
        "spend", F.round("spend", 2).try_cast(MONEY_TOTAL_TYPE)
    )
    reports = {
        "views": with_row_number(
            by_device,
            "platform",
            F.desc_nulls_first("video_views"),
            F.asc_nulls_last("device_type"),
        ),
        "scorecard": with_row_number(
            by_platform, F.desc_nulls_first("spend"), "platform"
        ),
        "months": with_row_number(by_month, "year", "month"),
    }
    return [df.withColumn("report", F.lit(name)) for name, df in reports.items()]


def _aggregate_measures(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    totals = rows.groupBy(*group_cols).agg(
        *(F.try_sum(name).alias(name) for name in _MEASURES)
    )
    return totals.withColumn("spend", F.col("spend").try_cast(MONEY_TOTAL_TYPE))
