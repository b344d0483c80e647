"""Filters and aggregations on unified rows, shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import USD
from adloom.functions.text import normalize_code
from adloom.schemas import AD_KEY


def filter_timestamped(unified_df: DataFrame) -> DataFrame:
    """Return rows with a non-null timestamp, since only those count as facts."""
    return unified_df.filter(F.isnotnull("timestamp_utc"))


def filter_usd_spend(unified_df: DataFrame) -> DataFrame:
    """Return rows with non-null spend whose currency is exactly USD."""
    return unified_df.filter((F.col("currency") == USD) & F.isnotnull("spend"))


def aggregate_spend_per_ad(unified_df: DataFrame, *periods: Column) -> DataFrame:
    """Count USD ``facts`` and sum their ``spend`` per ad and period.

    Partial aggregation in each task handles data skew, reducing even an ad with most of the rows to one row
    per period. Windows partitioned by ad are safe to use on the result.
    """
    facts_df = filter_timestamped(filter_usd_spend(unified_df))
    return facts_df.groupBy(*AD_KEY, *periods).agg(
        F.count("*").alias("facts"), F.sum("spend").alias("spend")
    )


def aggregate_daily_spend(unified_df: DataFrame) -> DataFrame:
    """Aggregate spend per ad and UTC ``day`` using :func:`aggregate_spend_per_ad`."""
    return aggregate_spend_per_ad(unified_df, F.to_date("timestamp_utc").alias("day"))


def get_lifecycle_reports(unified_df: DataFrame) -> DataFrame:
    """Return facts with a non-null lifecycle status, trimmed and upper-cased as ``lifecycle_status``."""
    facts_df = filter_timestamped(unified_df).filter(F.isnotnull("ad_lifecycle_status"))
    return facts_df.select(
        *AD_KEY,
        "timestamp_utc",
        normalize_code("ad_lifecycle_status").alias("lifecycle_status")
    )
