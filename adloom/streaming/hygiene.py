"""Data quality consumers for topics: dead-letter handling, deduplication and heavy-hitter detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.payloads import is_json_object
from adloom.functions.times import clock_time, hours, is_before
from adloom.operators.events import get_payload_text, with_payload
from adloom.runtime import broadcast_if_small, cached
from adloom.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from adloom.sources.batch_tables import BatchTable, KeyedTable, SnapshotTable
from adloom.sources.warehouse import Warehouse
from adloom.streaming.consumer import (
    AppendingConsumer,
    MicroBatchConsumer,
    OrderedConsumer,
)


class DeadLetterConsumer(AppendingConsumer):
    """Writes invalid messages to a dead-letter table with their original bytes and the first matching ``reason``."""

    name = "dead_letters"
    schema = f"{MESSAGE_SCHEMA}, reason string"

    def transform(self, source_df: DataFrame) -> DataFrame:
        reason = (
            F.when(F.isnull("msg_value") | (F.length("msg_value") == 0), "no_value")
            .when(F.isnull("text"), "not_utf8")
            .when(~F.col("is_json"), "not_json")
            .when(~is_json_object(F.col("text")), "not_object")
            .when(get_payload_text("ad_id").isNull(), "no_ad")
            .when(clock_time(get_payload_text("timestamp")).isNull(), "no_time")
        )
        return (
            with_payload(source_df)
            .withColumn("reason", with_pushdown_barrier(reason))
            .filter(F.isnotnull("reason"))
        )


class Deduplicator(OrderedConsumer):
    """Drops a message if another with the same topic and value arrived within the previous 24 hours.

    Only the first occurrence in a day can be emitted, so any number of duplicates is aggregated to one
    row per day. Values are tracked in state by their SHA-256 digest. Expired state is skipped on read
    and evicted later.
    """

    name = "deduplicated_messages"
    VALUE = ("topic", "digest")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.passed = BatchTable(warehouse, self.name, MESSAGE_SCHEMA)
        schema = "topic string, digest binary, last_seen timestamp_ntz"
        self.seen = KeyedTable(
            self.state_area,
            "seen",
            schema,
            self.VALUE,
            {"last_seen": F.max},
            retain=_drop_expired_state,
            sort_by="last_seen",
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(F.isnotnull("msg_value")).withColumn(
            "digest", F.unhex(F.sha2("msg_value", 256))
        )

    def write_step(self, step_df: DataFrame, step_id: int) -> None:
        in_dedup_window = ~is_before(
            "last_seen", step_df.agg(F.min("arrived_at") - hours(24)).first()[0]
        )
        daily_df = step_df.groupBy(
            *self.VALUE, F.to_date("arrived_at").alias("day")
        ).agg(
            F.min(F.struct(*ARRIVAL_ORDER, "msg_key", "msg_value")).alias("first"),
            F.max("arrived_at").alias("last_seen"),
        )
        arrival_gap = F.col("first.arrived_at") - F.lag("last_seen").over(
            Window.partitionBy(*self.VALUE).orderBy("day")
        )
        with cached(daily_df):
            state_df = self.seen.read(
                before=step_id, only=daily_df, where=in_dedup_window
            )
            deduplicated_df = (
                daily_df.unionByName(state_df, allowMissingColumns=True)
                .withColumn("passes", arrival_gap.isNull() | (arrival_gap > hours(24)))
                .filter(F.col("passes") & F.isnotnull("first"))
            )
            self.passed.write(deduplicated_df.select("topic", "first.*"), step_id)
            self.seen.accumulate([daily_df], step_id)

    def result(self) -> DataFrame:
        return self.passed.read()


def _drop_expired_state(seen: DataFrame) -> DataFrame:
    latest_arrivals_df = broadcast_if_small(
        seen.groupBy("topic").agg(F.max("last_seen").alias("now"))
    )
    return seen.join(latest_arrivals_df, "topic").filter(
        F.col("now") - F.col("last_seen") <= hours(24)
    )


class HeavyHitters(MicroBatchConsumer):
    """Finds keys with at least 1% of a topic's messages using a fixed-size Misra-Gries summary.

    Each batch is counted exactly and merged into the summary (Agarwal et al., "Mergeable Summaries",
    PODS 2012). Counters never overestimate, and underestimate by at most 1/801 of the topic's messages.
    """

    name = "heavy_keys"
    COUNTERS = 800
    # Far enough below 1% that estimation error cannot cause a false negative for a key with that share.
    REPORTED_SHARE = 0.0075

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = "topic string, msg_key binary, keyed_messages bigint, estimated_messages bigint"
        self.summaries = SnapshotTable(warehouse, self.name, schema)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(F.isnotnull("msg_key")).select(
            "topic", "msg_key", F.lit(1).alias("count")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.summaries.read(before=batch_id)
        topic_counts_df = batch_df.select("topic", "count").union(
            state_df.select("topic", "keyed_messages").distinct()
        )
        key_counts_df = batch_df.union(
            state_df.select("topic", "msg_key", "estimated_messages").dropna()
        )
        topic_window = Window.partitionBy("topic")
        cutoff_count = F.max(
            F.when(F.col("rank") > self.COUNTERS, F.col("count")).otherwise(0)
        ).over(topic_window)
        counters_df = (
            key_counts_df.groupBy("topic", "msg_key")
            .agg(F.sum("count").alias("count"))
            .withColumn(
                "rank", F.row_number().over(topic_window.orderBy(F.desc("count")))
            )
            .filter(F.col("rank") <= self.COUNTERS + 1)
            .withColumn("estimated_messages", F.col("count") - cutoff_count)
            .filter(F.col("estimated_messages") > 0)
        )
        totals_df = topic_counts_df.groupBy("topic").agg(
            F.sum("count").alias("keyed_messages")
        )
        self.summaries.write(totals_df.join(counters_df, "topic", "left"), batch_id)

    def result(self) -> DataFrame:
        is_heavy_hitter = (
            F.col("estimated_messages") >= F.col("keyed_messages") * self.REPORTED_SHARE
        )
        heavy_hitters_df = self.summaries.read().filter(is_heavy_hitter)
        return heavy_hitters_df.select(
            "topic",
            F.lower(F.hex("msg_key")).alias("key_hex"),
            "keyed_messages",
            "estimated_messages",
        )
