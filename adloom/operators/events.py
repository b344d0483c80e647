"""Serialize facts to JSON messages on the status and lifecycle topics, and parse them back into rows.

Decoding is stateless, so it works on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions import payloads
from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.labels import UNKNOWN_DEVICE
from adloom.functions.text import normalize_code
from adloom.functions.times import iso_text, utc_time
from adloom.schemas import (
    ARRIVAL_ORDER,
    LIFECYCLE_TOPIC,
    METRIC_COLUMNS,
    MONEY_TYPE,
    STATUS_TOPIC,
    UNIFIED_COLUMNS,
    UNIFIED_TYPES,
)


def encode(unified: DataFrame) -> DataFrame:
    """Serialize each timestamped row to one message per topic, keyed by ad ID, in a single scan."""
    timestamp = F.col("timestamp_utc").alias("timestamp")
    status_payload = F.struct(
        "ad_id",
        timestamp,
        F.col("pipeline_status").alias("status"),
        F.col("platform").alias("source_platform"),
        F.struct(*UNIFIED_COLUMNS).alias("full_record"),
    )
    lifecycle_payload = F.struct(
        "ad_id",
        timestamp,
        F.col("ad_lifecycle_status").alias("lifecycle_status"),
        "device_type",
        F.struct(*METRIC_COLUMNS).alias("metrics"),
    )

    def build_message(topic: str, payload: Column) -> Column:
        value = F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")
        return F.struct(F.lit(topic).alias("topic"), value.alias("msg_value"))

    messages = F.array(
        build_message(STATUS_TOPIC, status_payload),
        build_message(LIFECYCLE_TOPIC, lifecycle_payload),
    )
    return (
        unified.filter(F.isnotnull("timestamp_utc"))
        .withColumn("timestamp_utc", iso_text(F.col("timestamp_utc")))
        .select(F.col("ad_id").cast("binary").alias("msg_key"), F.inline(messages))
    )


def parse_published_messages(messages: DataFrame) -> DataFrame:
    """Parse the publisher's own messages from both topics into a common schema."""
    record_type = f"struct<device_type string, impressions bigint, clicks bigint, spend {MONEY_TYPE}, video_views bigint>"
    label_fields = (
        "timestamp string, status string, lifecycle_status string, device_type string"
    )
    schema = f"{label_fields}, full_record {record_type}, metrics {record_type}"
    text = F.col("msg_value").cast("string")
    return messages.withColumn(
        "body", with_pushdown_barrier(F.from_json(text, schema))
    ).select(
        "topic",
        F.col("msg_key").cast("string"),
        text.alias("msg_value"),
        F.col("body.timestamp").alias("event_time"),
        F.coalesce("body.status", "body.lifecycle_status").alias("status"),
        F.coalesce("body.full_record.device_type", "body.device_type").alias(
            "device_type"
        ),
        *(
            F.coalesce(f"body.full_record.{name}", f"body.metrics.{name}").alias(name)
            for name in METRIC_COLUMNS
        ),
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the decoded value as ``text`` (null if not UTF-8), an ``is_json`` flag and the parsed ``payload``."""
    # JSON allows duplicate object keys. Spark only exposes this option as a session config.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("text")
    return (
        messages.withColumn("text", payloads.decode_utf8(F.col("msg_value")))
        .withColumn(
            "payload", with_pushdown_barrier(payloads.parse_json_with_checksum(text))
        )
        .withColumn(
            "is_json",
            F.coalesce(payloads.is_single_json_value("payload", text), F.lit(False)),
        )
    )


def get_payload_text(path: str) -> Column:
    """Return the payload field at a dotted path, or null if it is not a JSON string."""
    return payloads.text_field("payload", path)


def get_payload_metrics(path: str) -> dict[str, Column]:
    """Extract the four metrics from the payload object at ``path``. Each is null unless it is a JSON number."""
    return {
        name: payloads.number_field("payload", f"{path}.{name}", UNIFIED_TYPES[name])
        for name in METRIC_COLUMNS
    }


def parse_valid_messages(messages: DataFrame, *topics: str) -> DataFrame:
    """Keep messages on ``topics`` whose value is a single JSON object, and extract ``ad_id`` and ``time_text``."""
    return (
        with_payload(messages.filter(F.col("topic").isin(*topics)))
        .filter(F.col("is_json") & payloads.is_json_object(F.col("text")))
        .withColumns(
            {
                "ad_id": get_payload_text("ad_id"),
                "time_text": get_payload_text("timestamp"),
            }
        )
    )


def filter_non_null(events: DataFrame, *fields: str) -> DataFrame:
    """Drop events with a null in any of ``fields``. Each field is extracted from the payload only once."""
    for name in fields:
        events = events.withColumn(name, with_pushdown_barrier(F.col(name))).filter(
            F.isnotnull(name)
        )
    return events


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` in UTC, dropping events whose timestamp is missing or unparseable."""
    return filter_non_null(
        filter_non_null(events, "time_text").withColumn(
            "event_time", utc_time("time_text")
        ),
        "event_time",
    )


def parse_status_events(messages: DataFrame) -> DataFrame:
    """Parse valid status messages into columns. Fields that are missing or have the wrong type are null."""
    return parse_valid_messages(messages, STATUS_TOPIC).withColumns(
        {
            "status": get_payload_text("status"),
            "platform": get_payload_text("source_platform"),
            "device_type": get_payload_text("full_record.device_type"),
            "currency": get_payload_text("full_record.currency"),
            **get_payload_metrics("full_record"),
        }
    )


def parse_monitor_events(messages: DataFrame) -> DataFrame:
    """Parse valid status messages using the live monitor's more lenient rules.

    A missing device defaults to ``unknown``, but an explicit null stays null. Video views also accept
    strings and booleans, and default to 0 if unparseable.
    """
    is_device_missing = ~payloads.has_field("payload", "full_record.device_type")
    return parse_valid_messages(messages, STATUS_TOPIC).withColumns(
        {
            "event_time": F.col("time_text"),
            "status": get_payload_text("status"),
            "source_platform": get_payload_text("source_platform"),
            "device_type": F.when(is_device_missing, UNKNOWN_DEVICE).otherwise(
                get_payload_text("full_record.device_type")
            ),
            "video_views": payloads.lenient_count_field(
                "payload", "full_record.video_views"
            ),
        }
    )


def parse_lifecycle_events(messages: DataFrame) -> DataFrame:
    """Parse valid lifecycle messages into columns. Fields that are missing or have the wrong type are null."""
    return parse_valid_messages(messages, LIFECYCLE_TOPIC).withColumns(
        {
            "lifecycle_status": get_payload_text("lifecycle_status"),
            "device_type": get_payload_text("device_type"),
            **get_payload_metrics("metrics"),
        }
    )


def get_state_updates(messages: DataFrame) -> DataFrame:
    """Return lifecycle events that have an ad ID, status and event time, with the status normalized to a code."""
    events = with_event_time(
        filter_non_null(parse_lifecycle_events(messages), "ad_id", "lifecycle_status")
    )
    return events.select(
        "ad_id",
        "event_time",
        *ARRIVAL_ORDER,
        normalize_code("lifecycle_status").alias("lifecycle_status"),
    )


def recency_sort_key() -> Column:
    """Return a struct that sorts state updates by event time, then arrival order, so ``max`` selects the latest."""
    return F.struct("event_time", *ARRIVAL_ORDER, "lifecycle_status")
