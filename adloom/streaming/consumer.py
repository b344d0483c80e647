"""Base classes for streaming consumers, providing checkpointing, triggers and a result that can be read at any time."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adloom.schemas import ARRIVAL_ORDER
from adloom.sources.batch_tables import BatchTable, KeyedTable, SnapshotTable
from adloom.sources.files import scratch_folder
from adloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Consumer(ABC):
    """Writes a stream to warehouse tables, resuming from its checkpoint when restarted on the same warehouse."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.state_area = warehouse.area(f"consumers/{self.name}")

    def start(
        self, source_df: DataFrame, interval: str = "10 seconds"
    ) -> StreamingQuery:
        """Process ``source_df`` at the given trigger interval until the returned query is stopped."""
        return self._checkpointed(source_df).trigger(processingTime=interval).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._checkpointed(source_df).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self.result()

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches the sink."""
        return source_df

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    def _checkpointed(self, source_df: DataFrame) -> DataStreamWriter:
        return self._writer(self.transform(source_df)).option(
            "checkpointLocation", f"{self.state_area.root}/checkpoint"
        )


class AppendingConsumer(Consumer):
    """Appends each transformed row to a Parquet table exactly once."""

    schema: str

    def result(self) -> DataFrame:
        return self.warehouse.read_or_empty(self.name, self.schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        columns = StructType.fromDDL(self.schema).names
        return (
            stream_df.select(columns)
            .writeStream.format("parquet")
            .option("path", self.warehouse.path(self.name))
        )


class MicroBatchConsumer(Consumer):
    """Processes each micro-batch as a DataFrame using ``foreachBatch``.

    Spark may replay the last batch after a restart, so :meth:`write_batch` must be idempotent: it writes
    only under its own batch ID and reads only state from earlier batches.
    """

    output_mode = "append"

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of transformed rows and write the output."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self.write_batch
        )


class UpsertingConsumer(MicroBatchConsumer):
    """Upserts the changed rows of a streaming aggregation into a table with one row per key.

    Late data is never dropped, so the state store retains every key. Use this when key cardinality
    grows with time or the number of ads.
    """

    schema: str
    keys: tuple[str, ...]
    combine: Mapping[str, Callable[[str], Column]] | None = None
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = KeyedTable(
            warehouse, self.name, self.schema, self.keys, self.combine
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class AccumulatingConsumer(UpsertingConsumer):
    """Aggregates each micro-batch independently; the table merges the partial aggregates using ``combine``.

    Use this when key cardinality grows with message volume. State is kept in storage, not in executor memory.
    """

    output_mode = "append"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.accumulate([batch_df], batch_id)


class OrderedConsumer(MicroBatchConsumer):
    """Processes messages in arrival order, for results that depend on earlier messages.

    Source files may be in any order, so a backlog must be read as a single micro-batch. It is processed in
    steps of whole arrival hours with about ``max_step_rows`` rows each, and completed steps are skipped on
    restart. Messages with an arrival time before that of a message in an earlier batch are still processed,
    but the result may then differ from true arrival order. They are logged and recorded in ``<name>_out_of_order``.
    """

    ARRIVAL_SCHEMA = "arrived_at timestamp_ntz, msg_partition int, msg_offset bigint"
    STEPS_PER_BATCH = 1_000_000
    max_step_rows = 500_000_000

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        progress_schema = f"done_hour bigint, newest struct<{self.ARRIVAL_SCHEMA}>"
        self.progress = SnapshotTable(self.state_area, "progress", progress_schema)
        self.out_of_order = BatchTable(
            warehouse, f"{self.name}_out_of_order", self.ARRIVAL_SCHEMA
        )

    @abstractmethod
    def write_step(self, step_df: DataFrame, step_id: int) -> None:
        """Process one step's messages, writing under ``step_id`` and reading only state from earlier steps."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        hour = F.col("arrival_hour")
        arrival_key = F.struct(*ARRIVAL_ORDER)
        first_step_id = batch_id * self.STEPS_PER_BATCH
        next_step_id = max([first_step_id - 1, *self.progress.batch_ids()]) + 1
        pending_df = batch_df.withColumn(
            "arrival_hour",
            F.unix_date(F.to_date("arrived_at")) * 24 + F.hour("arrived_at"),
        )
        if next_step_id > first_step_id:
            pending_df = pending_df.filter(
                hour > self.progress.read().first().done_hour
            )
        with scratch_folder(spark) as folder:
            staged_df = Warehouse(spark, folder).replace(
                "waiting", pending_df.sortWithinPartitions(hour)
            )
            if next_step_id == first_step_id > 0:
                self._report_out_of_order(staged_df, batch_id)
            for step_id, (first_hour, last_hour) in enumerate(
                self._steps(staged_df), start=next_step_id
            ):
                step_df = staged_df.filter(hour.between(first_hour, last_hour)).drop(
                    hour
                )
                self.write_step(step_df, step_id)
                arrivals_df = (
                    self.progress.read(before=step_id)
                    .select("newest")
                    .union(step_df.select(arrival_key))
                )
                progress_df = arrivals_df.agg(
                    F.lit(last_hour).alias("done_hour"), F.max("newest").alias("newest")
                )
                self.progress.write(progress_df, step_id)

    def _steps(self, pending_df: DataFrame) -> list[list[int]]:
        """Return the inclusive range of arrival hours for each step."""
        steps, remaining_capacity = [], 0
        for hour, count in sorted(pending_df.groupBy("arrival_hour").count().collect()):
            if count > remaining_capacity:
                steps.append([hour, hour])
                remaining_capacity = self.max_step_rows
            steps[-1][1] = hour
            remaining_capacity -= count
        return steps

    def _report_out_of_order(self, batch_df: DataFrame, batch_id: int) -> None:
        out_of_order_df = batch_df.filter(
            F.struct(*ARRIVAL_ORDER)
            < self.progress.read().select(F.max("newest")).scalar()
        )
        if count := out_of_order_df.count():
            self.out_of_order.write(out_of_order_df, batch_id)
            log.warning(
                "%d messages came out of arrival order; see %s",
                count,
                self.out_of_order.folder(batch_id),
            )
