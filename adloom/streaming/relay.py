"""Forward messages from the status topic to a push channel."""

import logging
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.events import with_payload
from adloom.runtime import cached, materialize
from adloom.schemas import STATUS_TOPIC
from adloom.sources.batch_tables import BatchTable
from adloom.sources.topics import Broker
from adloom.sources.warehouse import Warehouse
from adloom.streaming.consumer import MicroBatchConsumer

log = logging.getLogger(__name__)

CHANNEL = "pipeline-updates"
EVENT_NAME = "new-status"
_OFFSET_COLUMNS = ["msg_partition", "msg_offset"]

Sink = Callable[[DataFrame, int], object]
Push = Callable[[str, str, str], object]


class DeliveryFailure(NamedTuple):
    """Sink result holding the ``msg_partition`` and ``msg_offset`` of each undelivered message."""

    positions: DataFrame


class StatusRelay(MicroBatchConsumer):
    """Forwards each status message that is valid JSON to ``sink(messages, batch_id)``, unchanged.

    Forwarded messages are recorded in the ``status_relay`` table, which serves as the sink if none is given.
    After a restart, the last batch may be redelivered with the same id. Messages that are not valid JSON or
    that the sink reports in a :class:`DeliveryFailure` are logged in ``status_relay_skipped``.
    """

    name = "status_relay"
    POSITION = "msg_partition int, msg_offset bigint"
    SCHEMA = f"{POSITION}, channel string, event_name string, payload string"

    def __init__(self, warehouse: Warehouse, sink: Sink | None = None):
        super().__init__(warehouse)
        self.outbox = BatchTable(warehouse, self.name, self.SCHEMA)
        self.skipped = BatchTable(warehouse, f"{self.name}_skipped", self.POSITION)
        self.sink = sink

    def listen(
        self, broker: Broker, initial_start_time: datetime | None = None
    ) -> DataFrame:
        """Subscribe to status messages that arrive after the relay's initial start time, which defaults to now."""
        return broker.subscribe_since(
            [STATUS_TOPIC], self.state_area, initial_start_time
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return with_payload(source.filter(F.col("topic") == STATUS_TOPIC)).select(
            "msg_partition",
            "msg_offset",
            F.lit(CHANNEL).alias("channel"),
            F.lit(EVENT_NAME).alias("event_name"),
            F.when(F.col("is_json"), F.col("text")).alias("payload"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            forwarded_df, failed_offsets = batch_df.filter(
                F.isnotnull("payload")
            ), batch_df.filter(F.isnull("payload")).select(_OFFSET_COLUMNS)
            sink_result = self.sink(forwarded_df, batch_id) if self.sink else None
            if isinstance(sink_result, DeliveryFailure):
                forwarded_df = forwarded_df.join(
                    sink_result.positions, _OFFSET_COLUMNS, "left_anti"
                )
                failed_offsets = failed_offsets.unionByName(sink_result.positions)
            self.outbox.write(forwarded_df, batch_id)
            if failed_count := failed_offsets.count():
                self.skipped.write(failed_offsets, batch_id)
                log.warning(
                    "Skipped %d messages that failed; see %s",
                    failed_count,
                    self.skipped.folder(batch_id),
                )

    def result(self) -> DataFrame:
        return self.outbox.read()


def make_push_sink(connect: Callable[[], Push]) -> Sink:
    """Create a sink that pushes messages from the executors.

    Each task calls ``connect()`` to get a ``push(channel, event, payload)`` function. If a push raises an
    exception, the message is logged and skipped.
    """

    def push_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        push = connect()
        for batch in batches:
            for row_index, message in enumerate(batch.to_pylist()):
                try:
                    push(message["channel"], message["event_name"], message["payload"])
                except Exception:
                    log.exception(
                        "Skipped offset %d of partition %d",
                        message["msg_offset"],
                        message["msg_partition"],
                    )
                    yield batch.select(_OFFSET_COLUMNS).slice(row_index, 1)

    return lambda messages, _batch_id: DeliveryFailure(
        materialize(messages.mapInArrow(push_partition, StatusRelay.POSITION))
    )
