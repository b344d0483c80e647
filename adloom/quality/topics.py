"""Data quality audits for the stored topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.numbers import total
from adloom.operators.events import (
    filter_non_null,
    parse_status_events,
    with_event_time,
)
from adloom.operators.scans import with_preceding_aggregates
from adloom.schemas import AD_KEY

OFFSETS_PER_BLOCK = 1_000_000


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find offset gaps in each topic partition, with the arrival times of the messages before and after each gap."""
    keys = ("topic", "msg_partition")
    offset = F.col("msg_offset")
    previous = F.col("previous")
    offsets_df = messages_df.select(*keys, "msg_offset", "arrived_at")
    aggregates = {"previous": (F.max, F.struct("msg_offset", "arrived_at"))}
    return (
        with_preceding_aggregates(
            offsets_df, keys, F.floor(offset / OFFSETS_PER_BLOCK), [offset], aggregates
        )
        .filter(offset > previous.msg_offset + 1)
        .select(
            *keys,
            (previous.msg_offset + 1).alias("first_missing"),
            (offset - previous.msg_offset - 1).alias("missing_offsets"),
            previous.arrived_at.alias("last_arrival"),
            F.col("arrived_at").alias("next_arrival"),
        )
    )


def compute_publication_coverage(df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Reconcile facts with status messages for each platform and event day present in either input.

    Rows are matched by ad and timestamp. Unmatched facts count as ``unpublished_facts``, and unmatched
    messages (duplicates or unknown to the warehouse) as ``surplus_messages``. ``before_log`` flags days
    before the topic's earliest event, whose messages may simply have expired.
    """
    events_df = with_event_time(
        filter_non_null(parse_status_events(messages_df), *AD_KEY)
    )
    published_df = events_df.select(
        *AD_KEY,
        F.col("event_time").alias("timestamp_utc"),
        F.lit(False).alias("is_fact"),
    )
    facts_df = df.filter(F.isnotnull("timestamp_utc")).select(
        *AD_KEY, "timestamp_utc", F.lit(True).alias("is_fact")
    )
    count_diff = F.col("facts") - F.col("messages")
    first_logged_day = F.min(F.when(F.col("messages") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    return (
        facts_df.unionByName(published_df)
        .groupBy(*AD_KEY, "timestamp_utc")
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.count_if(~F.col("is_fact")).alias("messages"),
        )
        .groupBy("platform", F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("messages").alias("messages"),
            total(F.when(count_diff > 0, count_diff)).alias("unpublished_facts"),
            total(F.when(count_diff < 0, -count_diff)).alias("surplus_messages"),
        )
        .withColumn(
            "before_log", F.coalesce(F.col("day") < first_logged_day, F.lit(False))
        )
    )
