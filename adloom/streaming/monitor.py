"""Live monitoring of the status topic: counters, recent events and a feed labelled by severity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import UNKNOWN_ID, is_quarantine_code
from adloom.functions.payloads import has_field
from adloom.functions.times import iso_millis_text
from adloom.operators.events import parse_monitor_events
from adloom.operators.scans import with_row_number
from adloom.schemas import ARRIVAL_ORDER, STATUS_TOPIC
from adloom.sources.batch_tables import SnapshotTable
from adloom.sources.warehouse import Warehouse
from adloom.streaming.consumer import AppendingConsumer, MicroBatchConsumer


def sort_newest_first(events: DataFrame) -> DataFrame:
    """Sort events in descending arrival order."""
    return events.orderBy(*map(F.desc, ARRIVAL_ORDER))


class StatusEventLog(AppendingConsumer):
    """Appends one flattened row per valid status message. A missing status field defaults to UNKNOWN."""

    name = "status_events"
    schema = (
        "msg_partition int, msg_offset bigint, ad_id string, event_time string, status string, "
        "source_platform string, device_type string, video_views bigint"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        status = F.when(has_field("payload", "status"), F.col("status")).otherwise(
            UNKNOWN_ID
        )
        return parse_monitor_events(source).withColumn("status", status)


class LabelledFeed(AppendingConsumer):
    """Labels status events as ok, error or neutral. A missing event time falls back to the arrival time."""

    name = "status_feed"
    schema = (
        "msg_partition int, msg_offset bigint, ad_id string, status string, severity string, shown_time string, "
        "arrived_at timestamp_ntz"
    )

    def transform(self, source: DataFrame) -> DataFrame:
        status = F.col("status")
        time_text = F.col("time_text")
        severity = F.when(status == "PROCESSED", "ok").when(
            status.isin("ERROR", "QUARANTINED"), "error"
        )
        display_time = F.when(time_text != "", time_text).otherwise(
            iso_millis_text(F.col("arrived_at"))
        )
        return parse_monitor_events(source).withColumns(
            {"severity": severity.otherwise("neutral"), "shown_time": display_time}
        )

    def result(self) -> DataFrame:
        return sort_newest_first(super().result()).drop("arrived_at")


class StatusCounters(MicroBatchConsumer):
    """Maintains running counts of total, valid and quarantined events, plus total video views."""

    name = "status_counters"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = (
            "total_events bigint, quarantined_count bigint, total_video_views bigint"
        )
        self.snapshots = SnapshotTable(warehouse, self.name, schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_monitor_events(source).agg(
            F.count("*").alias("total_events"),
            F.count_if(is_quarantine_code("status")).alias("quarantined_count"),
            F.try_sum("video_views").alias("total_video_views"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshots.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        def percent_of_total(count_column: str) -> Column:
            unrounded_pct = F.try_divide(
                F.col(count_column).cast("decimal(19,0)") * 100, "total_events"
            )
            return F.coalesce(F.bround(unrounded_pct, 1), F.lit(0)).cast("decimal(4,1)")

        snapshot = self.snapshots.read()
        # Aggregate the single-row snapshot so that a row of zeros is returned before the first message arrives.
        counters = snapshot.agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in snapshot.columns
            )
        )
        return counters.withColumn(
            "valid_count", F.col("total_events") - F.col("quarantined_count")
        ).select(
            "total_events",
            "valid_count",
            "quarantined_count",
            percent_of_total("valid_count").alias("valid_pct"),
            percent_of_total("quarantined_count").alias("quarantined_pct"),
            "total_video_views",
        )


class RecentEvents(MicroBatchConsumer):
    """Keeps the last ``size`` valid status messages to arrive, regardless of read order."""

    name = "recent_events"
    SHOWN = (
        "event_time",
        "source_platform",
        "device_type",
        "video_views",
        "status",
        "ad_id",
    )
    SCHEMA = (
        "event_time string, source_platform string, device_type string, video_views bigint, status string, "
        "ad_id string, arrived_at timestamp_ntz, msg_partition int, msg_offset bigint"
    )

    def __init__(self, warehouse: Warehouse, size: int = 20):
        super().__init__(warehouse)
        self.size = size
        self.snapshots = SnapshotTable(warehouse, self.name, self.SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(F.col("topic") == STATUS_TOPIC)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Parse only the newest messages, falling back to the full batch if too few of them are valid.
        events = parse_monitor_events(sort_newest_first(batch_df).limit(10 * self.size))
        if events.count() < self.size:
            events = parse_monitor_events(batch_df)
        previous_events = self.snapshots.read(before=batch_id)
        self.snapshots.write(
            sort_newest_first(
                events.select(previous_events.columns).union(previous_events)
            ).limit(self.size),
            batch_id,
        )

    def result(self) -> DataFrame:
        return with_row_number(
            self.snapshots.read(), *map(F.desc, ARRIVAL_ORDER)
        ).select("position", *self.SHOWN)

    def device_counts(self) -> DataFrame:
        """Count the recent events per device, most frequent first."""
        by_device = (
            self.snapshots.read()
            .filter(F.isnotnull("device_type"))
            .groupBy("device_type")
        )
        return with_row_number(
            by_device.agg(F.count("*").alias("events")), F.desc("events"), "device_type"
        )

    def views_by_platform(self) -> DataFrame:
        """Sum video views per platform over the recent events."""
        events = self.snapshots.read().withColumnRenamed("source_platform", "platform")
        by_platform = events.filter(F.isnotnull("platform")).groupBy("platform")
        return by_platform.agg(F.try_sum("video_views").alias("video_views"))
