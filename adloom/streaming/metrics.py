"""Streaming aggregations over the topics. Results are independent of read order and include late messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.labels import is_quarantine_code
from adloom.functions.numbers import total, sum_columns
from adloom.functions.times import floor_hour, hours, interval_to_units
from adloom.operators import events
from adloom.schemas import COUNT_COLUMNS, STATUS_TOPIC, TOPICS
from adloom.sources.batch_tables import SnapshotTable
from adloom.sources.warehouse import Warehouse
from adloom.streaming.consumer import AccumulatingConsumer, UpsertingConsumer


class HourlyMetrics(UpsertingConsumer):
    """Aggregates delivery metrics from the lifecycle topic by event hour and device."""

    name = "hourly_metrics"
    schema = (
        "hour_start timestamp_ntz, device_type string, events bigint, impressions bigint, clicks bigint, "
        "video_views bigint"
    )
    keys = ("hour_start", "device_type")

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            events.with_event_time(events.parse_lifecycle_events(source))
            .groupBy(floor_hour("event_time").alias("hour_start"), "device_type")
            .agg(F.count("*").alias("events"), *sum_columns(*COUNT_COLUMNS))
        )


class QuarantineAlerts(UpsertingConsumer):
    """Counts quarantined events per platform in six-hour arrival-time windows that slide every hour.

    A window triggers an alert if it has at least ten events and at least 20% of them are quarantined. The
    ``quarantine_alerts`` table always holds the windows that currently meet both thresholds.
    """

    name = "quarantine_windows"
    schema = "platform string, window_start timestamp_ntz, events bigint, quarantined bigint, alert boolean"
    keys = ("platform", "window_start")
    ALERT_TABLE = "quarantine_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.alerting = SnapshotTable(self.state_area, "alerting", self.schema)

    def transform(self, source: DataFrame) -> DataFrame:
        should_alert = (F.col("events") >= 10) & (
            F.col("quarantined") * 5 >= F.col("events")
        )
        return (
            events.parse_status_events(source)
            .select(
                "platform",
                "arrived_at",
                is_quarantine_code("status").alias("is_quarantined"),
            )
            .groupBy("platform", F.window("arrived_at", "6 hours", "1 hour"))
            .agg(
                F.count("*").alias("events"),
                F.count_if("is_quarantined").alias("quarantined"),
            )
            .withColumns({"window_start": F.col("window.start"), "alert": should_alert})
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self.table.upsert(batch_df, batch_id)
        previous_alerts = self.alerting.read(before=batch_id)
        unchanged_alerts = previous_alerts.join(
            updates,
            [previous_alerts[key].eqNullSafe(updates[key]) for key in self.keys],
            "left_anti",
        )
        alerts = self.alerting.write(
            unchanged_alerts.unionByName(updates.filter("alert")), batch_id
        )
        self.warehouse.replace(self.ALERT_TABLE, alerts)


class Lateness(UpsertingConsumer):
    """Counts status events per platform and arrival day, banded by the delay between event time and arrival."""

    name = "event_lateness"
    schema = "platform string, arrival_day date, band string, events bigint, max_delay_seconds bigint"
    keys = ("platform", "arrival_day", "band")
    # Exclusive upper bound on the delay for each band, in hours.
    BANDS = {"early": 0, "on_time": 3, "same_day": 24, "same_week": 168}

    def transform(self, source: DataFrame) -> DataFrame:
        delay = F.col("arrived_at") - F.col("event_time")
        band = F.coalesce(
            *(F.when(delay < hours(limit), name) for name, limit in self.BANDS.items()),
            F.lit("older"),
        )
        return (
            events.with_event_time(events.parse_status_events(source))
            .groupBy(
                "platform",
                F.to_date("arrived_at").alias("arrival_day"),
                band.alias("band"),
            )
            .agg(
                F.count("*").alias("events"),
                F.max(interval_to_units(delay, "second")).alias("max_delay_seconds"),
            )
        )


class CurrentLifecycle(UpsertingConsumer):
    """Tracks each ad id's latest lifecycle status by event time, so a late message never overwrites a newer one."""

    name = "current_lifecycle"
    schema = (
        "ad_id string, lifecycle_status string, status_time timestamp_ntz, arrived_at timestamp_ntz, "
        "first_time timestamp_ntz, events bigint"
    )
    keys = ("ad_id",)

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            events.get_state_updates(source)
            .groupBy("ad_id")
            .agg(
                F.max(events.recency_sort_key()).alias("winner"),
                F.min("event_time").alias("first_time"),
                F.count("*").alias("events"),
            )
            .select("ad_id", "winner.*", "first_time", "events")
            .withColumnRenamed("event_time", "status_time")
        )


class TopicReconciliation(AccumulatingConsumer):
    """Counts messages per ad id and event time on each topic and reports the keys whose counts differ."""

    name = "topic_pairs"
    schema = (
        "ad_id string, event_time timestamp_ntz, status_messages bigint, lifecycle_messages bigint, "
        "last_arrived_at timestamp_ntz"
    )
    keys = ("ad_id", "event_time")
    combine = {
        "status_messages": F.sum,
        "lifecycle_messages": F.sum,
        "last_arrived_at": F.max,
    }

    def transform(self, source: DataFrame) -> DataFrame:
        is_status_topic = (F.col("topic") == STATUS_TOPIC).cast("int")
        valid_messages = events.with_event_time(
            events.filter_non_null(
                events.parse_valid_messages(source, *TOPICS), "ad_id"
            )
        )
        return valid_messages.select(
            *self.keys,
            is_status_topic.alias("status_messages"),
            (1 - is_status_topic).alias("lifecycle_messages"),
            F.col("arrived_at").alias("last_arrived_at"),
        )

    def result(self) -> DataFrame:
        status_count = F.col("status_messages")
        lifecycle_count = F.col("lifecycle_messages")
        outcome = (
            F.when(lifecycle_count == 0, "status_only")
            .when(status_count == 0, "lifecycle_only")
            .otherwise("uneven")
        )
        mismatches = self.table.read().filter(status_count != lifecycle_count)
        return mismatches.select(
            *self.keys,
            status_count,
            lifecycle_count,
            outcome.alias("outcome"),
            "last_arrived_at",
        )


class DeliverySessions(AccumulatingConsumer):
    """Sessionizes each ad id's impressions, starting a new session after a gap of more than three hours.

    Events are pre-aggregated into fixed time slots as long as the maximum gap, so a slot never spans two sessions.
    Adjacent slots are merged into sessions at read time, which lets a late event merge two existing sessions.
    """

    name = "delivery_slots"
    schema = (
        "ad_id string, slot bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, "
        "impressions bigint, clicks bigint"
    )
    keys = ("ad_id", "slot")
    combine = {
        "session_start": F.min,
        "session_end": F.max,
        "events": F.sum,
        "impressions": total,
        "clicks": total,
    }
    MAX_PAUSE_HOURS = 3

    def transform(self, source: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        epoch_hour = F.unix_date(F.to_date(event_time)) * 24 + F.hour(event_time)
        delivery_events = events.with_event_time(
            events.filter_non_null(
                events.parse_lifecycle_events(source), "ad_id", "impressions"
            )
        )
        return delivery_events.filter(F.col("impressions") >= 1).select(
            "ad_id",
            F.floor(epoch_hour / self.MAX_PAUSE_HOURS).alias("slot"),
            event_time.alias("session_start"),
            event_time.alias("session_end"),
            F.lit(1).alias("events"),
            "impressions",
            "clicks",
        )

    def result(self) -> DataFrame:
        ad_window = Window.partitionBy("ad_id").orderBy("slot")
        gap = F.col("session_start") - F.lag("session_end").over(ad_window)
        return (
            self.table.read()
            .withColumn("follows_pause", gap > hours(self.MAX_PAUSE_HOURS))
            .withColumn("session", F.count_if("follows_pause").over(ad_window))
            .groupBy("ad_id", "session")
            .agg(
                *(agg_func(name).alias(name) for name, agg_func in self.combine.items())
            )
            .drop("session")
        )
