"""The full rule set for any feed: convert timestamps to UTC, normalize labels and default missing metrics to 0.

Every step is a projection or a join with a small table, so the ad rows are never shuffled and
the same functions work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.labels import (
    UNKNOWN_DEVICE,
    UNKNOWN_ID,
    is_quarantine_code,
    normalize_currency,
    normalize_device,
    normalize_status,
)
from adloom.functions.text import quoted
from adloom.operators.fx import convert_hourly
from adloom.operators.roles import map_feed_columns, with_clock_time
from adloom.operators.zones import with_utc_time
from adloom.schemas import UNIFIED_COLUMNS
from adloom.sources.feeds import Feed


def normalize_feed_devices(feed: Feed) -> Feed:
    """Replace the feed's device column with a canonical ``device_type``, leaving other columns unchanged."""
    spec, df = feed
    if spec.device not in df.columns:
        return Feed(spec.cleaned(), df.withColumn("device_type", F.lit(UNKNOWN_DEVICE)))
    normalized = df.withColumn("device_type", normalize_device(quoted(spec.device)))
    return Feed(
        spec.cleaned(),
        normalized if spec.device == "device_type" else normalized.drop(spec.device),
    )


def conform(feeds: Sequence[Feed], keep: Sequence[str] = ()) -> DataFrame:
    """Conform all feed rows to the unified schema, still in local currency, and add a quarantine ``reason``.

    The reason is ``status`` for a quarantine status, else ``time`` for an unparseable timestamp, else null.
    ``keep`` lists additional feed columns to pass through.
    """
    df = with_utc_time(
        with_quarantine_reason(map_feed_columns(feeds, missing_metric=0, keep=keep))
    )
    normalized_columns = {
        "ad_id": F.coalesce("ad_id", F.lit(UNKNOWN_ID)),
        "currency": normalize_currency("currency"),
        "pipeline_status": F.col("normal_status"),
        "device_type": normalize_device("device_type"),
    }
    return df.withColumns(normalized_columns).select(*UNIFIED_COLUMNS, "reason", *keep)


def with_quarantine_reason(mapped: DataFrame) -> DataFrame:
    """Add ``clock_time``, ``normal_status`` and the quarantine ``reason`` to the output of :func:`map_feed_columns`."""
    df = with_clock_time(mapped).withColumn(
        "normal_status", with_pushdown_barrier(normalize_status("pipeline_status"))
    )
    reason = F.when(is_quarantine_code("normal_status"), "status").when(
        F.isnull("clock_time"), "time"
    )
    return df.withColumn("reason", reason)


def filter_accepted(conformed: DataFrame) -> DataFrame:
    """Return the conformed rows that passed validation, still in local currency."""
    return conformed.filter(F.isnull("reason")).drop("reason")


def quarantined(conformed: DataFrame) -> DataFrame:
    """Return the conformed rows that have a quarantine reason."""
    return conformed.filter(F.isnotnull("reason"))


def standardize(conformed: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the accepted rows with spend converted to USD."""
    return convert_hourly(filter_accepted(conformed), quotes).select(*UNIFIED_COLUMNS)


def convert_accepted_to_usd(conformed: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert accepted rows to USD and pass quarantined rows through unchanged."""
    is_accepted = F.isnull("reason")
    money_columns = {
        name: F.when(is_accepted, F.col(name)).otherwise(F.col(f"local_{name}"))
        for name in ("spend", "currency")
    }
    return (
        convert_hourly(conformed, quotes)
        .withColumns(money_columns)
        .select(*UNIFIED_COLUMNS, "reason")
    )
