"""Transports for keyed messages: Kafka, or a Parquet-backed log when no broker is available.

Both publish rows of ``topic``, ``msg_key`` and ``msg_value``, and both deliver rows matching
:data:`adloom.schemas.MESSAGE_SCHEMA`, so producers and consumers work with either.
"""

import secrets
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.functions.times import instant_to_utc, is_before
from adloom.runtime import (
    fits_broadcast,
    materialize,
    run_concurrently,
    repartition_if_small,
    unsorted_writes,
)
from adloom.schemas import MESSAGE_SCHEMA, TOPIC_MESSAGES
from adloom.sources import files
from adloom.sources.batch_tables import BatchTable, SnapshotTable
from adloom.sources.literals import empty_table
from adloom.sources.warehouse import Warehouse

_PARTITION_COLUMNS = ["topic", "msg_partition"]
_PARTITION_SCHEMA = "topic string, msg_partition int"
# JSON compresses much better with zstd. Keep row groups small because each open file buffers one.
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}


class Broker(Protocol):
    """The message transport interface used by producers and consumers."""

    def publish(self, messages: DataFrame, topics: Sequence[str]) -> DataFrame:
        """Publish all messages and return those that arrived on ``topics`` during the call."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Stream the topics from their earliest offsets."""

    def subscribe_since(
        self, topics: Sequence[str], state: Warehouse, since: datetime | None = None
    ) -> DataFrame:
        """Stream messages arriving at or after ``since`` (UTC), which defaults to the consumer's first startup.

        ``state`` is the consumer's own state directory. A restarted consumer keeps its original starting position.
        """


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector, for example ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, topics: Sequence[str]) -> DataFrame:
        start_time = time.time()
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection()
        ).save()
        time_range = {
            **_build_starting_timestamp_options(start_time),
            "endingTimestamp": int(time.time() * 1000) + 1,
        }
        reader = self.spark.read.format("kafka").options(
            **self._connection(), **time_range
        )
        return from_kafka_records(reader.option("subscribe", ",".join(topics)).load())

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return self._stream(topics, {"startingOffsets": "earliest"})

    def subscribe_since(
        self, topics: Sequence[str], state: Warehouse, since: datetime | None = None
    ) -> DataFrame:
        if since is None:
            return self._stream(topics, {"startingOffsets": "latest"})
        return self._stream(
            topics,
            _build_starting_timestamp_options(
                since.replace(tzinfo=timezone.utc).timestamp()
            ),
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _stream(
        self, topics: Sequence[str], start_options: Mapping[str, object]
    ) -> DataFrame:
        options = {**self._connection(), "subscribe": ",".join(topics), **start_options}
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def _build_starting_timestamp_options(epoch_seconds: float) -> dict[str, object]:
    return {
        "startingTimestamp": int(epoch_seconds * 1000),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        "key", "value", "topic", "partition", "offset", instant_to_utc("timestamp")
    ).toDF("msg_key", "msg_value", "topic", "msg_partition", "msg_offset", "arrived_at")


@dataclass(frozen=True)
class FileBroker:
    """A broker backed by a warehouse's ``topic_messages`` table, partitioned by topic.

    ``options`` are passed to the file stream source, for example ``maxFilesPerTrigger``.
    """

    warehouse: Warehouse
    partitions: int = 3
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Create an empty log so that consumers can start before anything is published."""
        files.make_folder(self.warehouse.spark, self.warehouse.path(TOPIC_MESSAGES))

    def publish(self, messages: DataFrame, topics: Sequence[str]) -> DataFrame:
        spark = self.warehouse.spark
        path = self.warehouse.path(TOPIC_MESSAGES)
        with unsorted_writes(spark), files.scratch_folder(spark) as staging_path:
            with_offsets_df = self._with_offsets(self._staged(messages, staging_path))
            timestamped_df = with_offsets_df.withColumn(
                "arrived_at", instant_to_utc(F.current_timestamp())
            )
            existing_files = set(files.list_input_paths(self.read()))
            # Use a unique attempt ID so this write cannot commit files left by an interrupted write.
            writer = timestamped_df.write.option(
                "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
            )
            writer.options(**_FILE_OPTIONS).partitionBy("topic").parquet(
                path, mode="append"
            )
        new_files = [
            file
            for file in files.list_input_paths(self.read())
            if file not in existing_files
        ]
        if not new_files:
            return empty_table(spark, MESSAGE_SCHEMA)
        published_df = (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("basePath", path)
            .parquet(*new_files)
        )
        return published_df.filter(F.col("topic").isin(*topics))

    def read(self) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return self.warehouse.read_or_empty(TOPIC_MESSAGES, MESSAGE_SCHEMA)

    def subscribe(self, topics: Sequence[str] | None = None) -> DataFrame:
        messages = self.warehouse.stream(TOPIC_MESSAGES, MESSAGE_SCHEMA, **self.options)
        return repartition_if_small(
            (
                messages
                if topics is None
                else messages.filter(F.col("topic").isin(*topics))
            ),
            self.read(),
        )

    def subscribe_since(
        self, topics: Sequence[str], state: Warehouse, since: datetime | None = None
    ) -> DataFrame:
        messages = self.subscribe(topics)
        start_time = BatchTable(state, "start_time", "since timestamp_ntz")
        offsets_schema = (
            f"{_PARTITION_SCHEMA}, last_old_offset bigint, latest timestamp_ntz"
        )
        start_offsets = BatchTable(state, "start_offsets", offsets_schema)
        if not start_time.batch_ids() and not start_offsets.batch_ids():
            if since is None:
                high_watermarks = (
                    F.max("msg_offset").alias("last_old_offset"),
                    F.max("arrived_at").alias("latest"),
                )
                start_offsets.write(
                    self.read().groupBy(_PARTITION_COLUMNS).agg(*high_watermarks), 0
                )
            else:
                start_time.write(
                    state.spark.range(1).select(
                        F.lit(str(since)).cast("timestamp_ntz").alias("since")
                    ),
                    0,
                )
        if start_time.batch_ids():
            return messages.filter(
                ~is_before("arrived_at", start_time.read().first().since)
            )
        # Arrival time may not increase with offset, so a message is new if either exceeds its high watermark.
        is_old = (F.col("msg_offset") <= F.col("last_old_offset")) & (
            F.col("arrived_at") <= F.col("latest")
        )
        joined_df = messages.join(start_offsets.read(), _PARTITION_COLUMNS, "left")
        return joined_df.filter(~is_old.eqNullSafe(True)).select(*messages.columns)

    def _staged(self, messages: DataFrame, staging_path: str) -> DataFrame:
        """Stage messages hash-partitioned by key, and return them with their ``file`` name and row index (``place``)."""
        partition = F.pmod(F.hash("msg_key"), F.lit(self.partitions)).alias(
            "msg_partition"
        )
        df = messages.select("msg_key", "msg_value", "topic", partition)
        df.write.options(**_FILE_OPTIONS).partitionBy(_PARTITION_COLUMNS).parquet(
            staging_path, mode="append"
        )
        staged_df = self.warehouse.spark.read.schema(df.schema).parquet(staging_path)
        return staged_df.selectExpr(
            "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
        )

    def _with_offsets(self, staged_df: DataFrame) -> DataFrame:
        """Assign each staged message the next offset in its partition.

        Each file gets a contiguous offset range from a running total of row counts, which avoids sorting messages.
        End offsets are committed first, so an interrupted publish leaves a gap but never causes duplicate offsets.
        """
        counts_df = staged_df.groupBy(*_PARTITION_COLUMNS, "file").agg(
            F.count("*").alias("size")
        )

        end_offsets = SnapshotTable(
            self.warehouse, "topic_end_offsets", f"{_PARTITION_SCHEMA}, size bigint"
        )
        versions = end_offsets.batch_ids()
        # Only an externally written log needs a full scan, and only once.
        previous_df = (
            end_offsets.read()
            if versions
            else self.read()
            .groupBy(_PARTITION_COLUMNS)
            .agg((F.max("msg_offset") + 1).alias("size"))
        )
        running_total = F.sum("size").over(
            Window.partitionBy(_PARTITION_COLUMNS).orderBy("file")
        )
        ranges_df = materialize(
            counts_df.unionByName(previous_df, allowMissingColumns=True).withColumn(
                "end", running_total
            )
        )
        new_offsets_df = ranges_df.groupBy(_PARTITION_COLUMNS).agg(
            F.max("end").alias("size")
        )
        commit_offsets = partial(
            end_offsets.write, new_offsets_df, max(versions, default=-1) + 1
        )
        _, can_broadcast = run_concurrently(
            self.warehouse.spark, [commit_offsets, partial(fits_broadcast, ranges_df)]
        )

        joined_df = staged_df.join(
            F.broadcast(ranges_df) if can_broadcast else ranges_df,
            [*_PARTITION_COLUMNS, "file"],
        )
        offset = (F.col("end") - F.col("size") + F.col("place")).alias("msg_offset")
        return joined_df.select("msg_key", "msg_value", *_PARTITION_COLUMNS, offset)
