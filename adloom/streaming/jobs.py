"""Jobs that run a streaming consumer over all available data in a folder's tables and return the result.

When rerun with the same ``out_dir``, a job processes only new files. To run continuously, or against
Kafka, call the consumer's ``start`` with a broker subscription.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_money, sum_columns
from adloom.operators.full_rules import conform
from adloom.schemas import (
    COUNT_COLUMNS,
    FX_QUOTES,
    LIFECYCLE_TOPIC,
    STATUS_TOPIC,
    TOPICS,
)
from adloom.sources.feeds import stream_feeds
from adloom.sources.topics import FileBroker
from adloom.sources.uploads import stream_uploads, get_upload_folder
from adloom.sources.warehouse import Warehouse
from adloom.streaming import hygiene, loads, metrics, monitor, ordered
from adloom.streaming.relay import Sink, StatusRelay

_ENVELOPE_COLUMNS = ("topic", "msg_partition", "msg_offset", "arrived_at")
# Limit the micro-batch size so that an interruption during a large backlog loses only the current batch's work.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def decode_status_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the status topic into a table of flat events, tolerating missing and mistyped fields."""
    return monitor.StatusEventLog(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, STATUS_TOPIC)
    )


def classify_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each status event as ok, error or neutral for the live feed, newest arrival first."""
    return monitor.LabelledFeed(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, STATUS_TOPIC)
    )


def monitor_status_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of total, valid and quarantined events and of video views."""
    return monitor.StatusCounters(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, STATUS_TOPIC)
    )


def recent_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the 20 most recently arrived status events for the monitor's table."""
    return _consume_recent_events(spark, data_dir, out_dir).result()


def recent_device_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the 20 most recently arrived status events by device."""
    return _consume_recent_events(spark, data_dir, out_dir).device_counts()


def recent_views_by_platform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum the video views of the 20 most recently arrived status events by platform."""
    return _consume_recent_events(spark, data_dir, out_dir).views_by_platform()


def relay_status_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sink: Sink | None = None,
    first_start: datetime | None = datetime(1970, 1, 1),
) -> DataFrame:
    """Forward every JSON message on the status topic to a push channel, skipping those that fail.

    Only messages that arrive after ``first_start`` are processed. The default predates all stored
    messages; None means the current time.
    """
    relay = StatusRelay(Warehouse(spark, out_dir), sink)
    broker = FileBroker(Warehouse(spark, data_dir), options=_BATCH_LIMIT_OPTIONS)
    return relay.catch_up(relay.listen(broker, first_start))


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly delivery totals by device, updating them as late messages arrive."""
    return metrics.HourlyMetrics(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, LIFECYCLE_TOPIC)
    )


def stream_quarantine_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a platform's quarantine rate is high in a sliding six-hour window."""
    return metrics.QuarantineAlerts(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, STATUS_TOPIC)
    )


def stream_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the lag between the reported hour and arrival time of status events, by platform."""
    return metrics.Lateness(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, STATUS_TOPIC)
    )


def stream_current_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each ad's current delivery state."""
    return metrics.CurrentLifecycle(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, LIFECYCLE_TOPIC)
    )


def stream_topic_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the two topics to find facts that were published to only one of them."""
    return metrics.TopicReconciliation(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, *TOPICS)
    )


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each ad's lifecycle events into periods of continuous delivery."""
    return metrics.DeliverySessions(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, LIFECYCLE_TOPIC)
    )


def stream_lifecycle_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract state transitions from the lifecycle topic, dropping consecutive repeats of the same state."""
    consumer = ordered.LifecycleChanges(Warehouse(spark, out_dir))
    return consumer.catch_up(_stream_full_backlog(spark, data_dir, LIFECYCLE_TOPIC))


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: Decimal = Decimal(50),
) -> DataFrame:
    """Alert once when an ad's dollar spend for a day reaches the budget."""
    consumer = ordered.BudgetAlerts(Warehouse(spark, out_dir), budget)
    return consumer.catch_up(_stream_full_backlog(spark, data_dir, STATUS_TOPIC))


def stream_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route invalid messages to a dead-letter table with the failure reason instead of silently dropping them."""
    dead_letters_df = hygiene.DeadLetterConsumer(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir)
    )
    return dead_letters_df.select(
        *_ENVELOPE_COLUMNS, "reason", F.length("msg_value").alias("value_bytes")
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate messages caused by publisher reruns."""
    deduplicated_df = hygiene.Deduplicator(Warehouse(spark, out_dir)).catch_up(
        _stream_full_backlog(spark, data_dir)
    )
    return deduplicated_df.select(
        *_ENVELOPE_COLUMNS, F.length("msg_value").alias("value_bytes")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally estimate each topic's heavy-hitter message keys in bounded memory."""
    return hygiene.HeavyHitters(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir)
    )


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert status messages into a copy of the star schema with last-write-wins semantics."""
    return loads.FactUpsert(Warehouse(spark, out_dir)).catch_up(
        _stream_messages(spark, data_dir, STATUS_TOPIC)
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each new CSV upload to its raw table exactly once, and return the state of every table."""
    source = Warehouse(spark, data_dir)
    consumer = loads.FileIngestion(Warehouse(spark, out_dir), get_upload_folder(source))
    return consumer.catch_up(stream_uploads(source, **_BATCH_LIMIT_OPTIONS))


def stream_standardize_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new feed rows to the unified and quarantine tables, and return daily totals for both."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    conformed_df = conform(stream_feeds(source, **_BATCH_LIMIT_OPTIONS))
    return (
        loads.FeedStandardizer(target, source.read(FX_QUOTES))
        .catch_up(conformed_df)
        .groupBy("table_name", "platform", F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *sum_columns(*COUNT_COLUMNS),
            sum_money("spend").alias("spend")
        )
    )


def _stream_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return FileBroker(
        Warehouse(spark, data_dir), options=_BATCH_LIMIT_OPTIONS
    ).subscribe(topics or None)


def _stream_full_backlog(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Stream all new files as a single micro-batch, which an ordered consumer splits into steps by arrival time."""
    return FileBroker(Warehouse(spark, data_dir)).subscribe(topics or None)


def _consume_recent_events(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> monitor.RecentEvents:
    consumer = monitor.RecentEvents(Warehouse(spark, out_dir))
    consumer.catch_up(_stream_messages(spark, data_dir, STATUS_TOPIC))
    return consumer
