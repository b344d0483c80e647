"""Parquet tables written in numbered batches so that writes can be retried safely.

Each batch is written to its own ``batch_id=N`` partition and becomes visible once Spark commits it.
A retry overwrites only that partition and never modifies the rows of earlier batches.

A writer deletes its own superseded batches, which bounds the directory count of a long-running stream.
Superseded batches from previous runs are listed by ``superseded_folders`` but not deleted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.runtime import repartition_for_aggregation
from adloom.sources import files
from adloom.sources.files import BATCH_ID, SNAPSHOT_MARKER
from adloom.sources.literals import empty_table
from adloom.sources.warehouse import Warehouse

# Retain a superseded batch for this many additional writes to support retries and in-flight reads.
GRACE_BATCHES = 8
_MAX_IN_LIST_VALUES = 1000


class BatchTable:
    """A table partitioned by batch ID, with batches written in ascending order."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self.spark = warehouse.spark
        self.path = warehouse.path(name)
        self.schema = schema
        self._written: set[int] = set()

    def folder(self, batch_id: int) -> str:
        """Return the partition path for a batch."""
        return files.get_batch_path(self.path, batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Conform ``rows`` to the table schema, write them as one batch, and return the stored batch."""
        conformed_df = rows.to(empty_table(self.spark, self.schema).schema)
        writer = conformed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.folder(batch_id), mode="overwrite")
        self._written.add(batch_id)
        return self.spark.read.schema(self.schema).parquet(self.folder(batch_id))

    def adopt(self, staging_path: str, batch_id: int) -> None:
        """Commit a staging directory of Parquet files as one batch. A missing directory yields an empty batch.

        The directory is moved into place. Rows are copied only when a retry must overwrite a previous attempt.
        """
        if not files.exists(self.spark, staging_path):
            self.write(empty_table(self.spark, self.schema), batch_id)
        elif files.exists(self.spark, self.folder(batch_id)):
            self.write(
                self.spark.read.schema(self.schema).parquet(staging_path), batch_id
            )
        else:
            files.make_folder(self.spark, self.path)
            files.move(self.spark, staging_path, self.folder(batch_id))
            files.write_success_marker(self.spark, self.folder(batch_id))
            self._written.add(batch_id)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally limited to those less than ``before``."""
        return [
            batch_id
            for batch_id in files.batch_ids(self.spark, self.path)
            if before is None or batch_id < before
        ]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` partition column."""
        schema = f"{self.schema}, {BATCH_ID} bigint"
        if not batch_ids:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, batch_ids))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to IDs less than ``before``."""
        return self.read_batches(self.batch_ids(before)).drop(BATCH_ID)

    def discard_own(self, before: int) -> None:
        """Delete batches written by this instance with IDs less than ``before``."""
        for batch_id in sorted(
            batch_id for batch_id in self._written if batch_id < before
        ):
            files.remove_folder(self.spark, self.folder(batch_id))
            self._written.remove(batch_id)


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot."""

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        files.make_folder(self.spark, f"{self.path}/{SNAPSHOT_MARKER}")
        stored_df = super().write(rows, batch_id)
        self.discard_own(before=sorted(self._written)[-GRACE_BATCHES - 1 :][0])
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to batch IDs less than ``before``."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop(BATCH_ID)

    def superseded_folders(self) -> list[str]:
        """List directories a retention job can delete without affecting reads or a retry of the latest write."""
        return [self.folder(batch_id) for batch_id in self.batch_ids()[:-2]]


class CumulativeTable(SnapshotTable):
    """A small table with frequent appends. Each batch includes all previous rows, so a read scans one directory."""

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        previous_df = self.read(before=batch_id)
        return super().write(
            previous_df.union(rows.to(previous_df.schema)).hint("rebalance"), batch_id
        )


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Plain Parquet has no ``MERGE``, and a full rewrite would make upsert cost scale with table size.
    Instead, each upsert writes only its own rows, and reads merge them by key. Each column takes its
    latest value unless ``combine`` specifies an aggregate for it, such as ``sum`` or ``max``.

    Every ``compact_every`` batches in a tier are compacted into one batch in the next tier, filtered by
    ``retain``. Only the base tier holds the full table; by default it is rewritten every 32,768 upserts.
    Files are sorted by ``sort_by`` to enable data skipping for filters on that column.
    """

    TIERS = ("changes", "merged_once", "merged_twice", "base")

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        retain: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 32,
        sort_by: str | None = None,
    ):
        self.tiers = [
            BatchTable(warehouse.area(name), tier, schema) for tier in self.TIERS
        ]
        self.changes, *_, self.base = self.tiers
        self.keys = tuple(keys)
        self.combine = combine or {}
        self.retain = retain
        self.compact_every = compact_every
        self.sort_by = sort_by
        self._recent: list[int] = []

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the stored batch. Retries are idempotent."""
        active = self._live_batches(before=batch_id)
        stored_df = self.changes.write(
            rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows, batch_id
        )
        for tier, next_tier in zip(self.tiers, self.tiers[1:]):
            if len(active[tier]) + 1 < self.compact_every:
                break
            merged_df = self._read(
                {
                    tier: [*active[tier], batch_id],
                    next_tier: active[next_tier] if next_tier is self.base else [],
                }
            )
            merged_df = self.retain(merged_df) if self.retain else merged_df
            next_tier.write(
                merged_df.orderBy(self.sort_by) if self.sort_by else merged_df, batch_id
            )
        self._recent = sorted({*self._recent, batch_id})[-GRACE_BATCHES:]
        for tier, cutoff in self._needed_from(self._recent[0]).items():
            tier.discard_own(before=cutoff)
        return stored_df

    def accumulate(self, partial_dfs: Sequence[DataFrame], batch_id: int) -> None:
        """Union the inputs, aggregate by key, and upsert. Each input has the keys and some ``combine`` columns."""
        unioned_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
        )
        self.upsert(
            unioned_df.groupBy(*self.keys).agg(*map(self._merged, self.combine)),
            batch_id,
        )

    def read(
        self,
        before: int | None = None,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read one row per key, optionally limited to batch IDs less than ``before`` and to the keys in ``only``.

        ``where`` filters the stored rows before they are merged and is pushed down to the file scan.
        """
        return self._read(self._live_batches(before), only, where)

    def last_batch_id(self) -> int | None:
        """Return the batch ID of the latest committed upsert, or None for a new table."""
        return max(
            (
                batch_id
                for batch_ids in self._live_batches().values()
                for batch_id in batch_ids
            ),
            default=None,
        )

    def superseded_folders(self) -> list[str]:
        """List directories a retention job can delete without affecting reads or a retry of the latest upsert."""
        cutoffs = self._needed_from(self.last_batch_id())
        return [
            tier.folder(batch_id)
            for tier, cutoff in cutoffs.items()
            for batch_id in tier.batch_ids(before=cutoff)
        ]

    def _live_batches(self, before: int | None = None) -> dict[BatchTable, list[int]]:
        """Return each tier's batch IDs not yet compacted into a higher tier, starting with the base tier."""
        active, max_compacted_id = {}, -1
        for tier in reversed(self.tiers):
            batch_ids = [
                batch_id
                for batch_id in tier.batch_ids(before)
                if batch_id > max_compacted_id
            ]
            active[tier] = batch_ids[-1:] if tier is self.base else batch_ids
            max_compacted_id = max(batch_ids, default=max_compacted_id)
        return active

    def _needed_from(self, batch_id: int | None) -> dict[BatchTable, int]:
        """Return each tier's lowest batch ID needed to read the table as of just before ``batch_id`` or later."""
        return {
            tier: min(active, default=batch_id or 0)
            for tier, active in self._live_batches(batch_id).items()
        }

    def _read(
        self,
        batches: Mapping[BatchTable, Sequence[int]],
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        tier_dfs = [
            tier.read_batches(batch_ids)
            for tier, batch_ids in batches.items()
            if batch_ids
        ]
        df = reduce(DataFrame.unionByName, tier_dfs or [self.changes.read_batches([])])
        columns = [name for name in df.columns if name != BATCH_ID]
        if where is not None:
            df = df.filter(where)
        if only is not None:
            df = df.join(
                only.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        if sum(map(len, batches.values())) > 1:
            # Input file size does not predict the row count after the semi join with ``only``.
            df = repartition_for_aggregation(df, self.keys) if only is None else df
            df = df.groupBy(*self.keys).agg(
                *(self._merged(name) for name in columns if name not in self.keys)
            )
        return df.select(*columns)

    def _merged(self, name: str) -> Column:
        agg_func = self.combine.get(name)
        return (agg_func(name) if agg_func else F.max_by(name, BATCH_ID)).alias(name)


def build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate covering the column's values: IN for low cardinality, otherwise BETWEEN."""
    values = [
        value
        for (value,) in rows.select(column)
        .dropna()
        .distinct()
        .take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())
