"""Spark runtime helpers: reliable checkpoints, size-based broadcasting and repartitioning, and concurrent actions."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
MAX_OPEN_FILES = 16
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 100 * 1024 * 1024
MAX_BROADCAST_FILE_BYTES = 16 * 1024 * 1024
GROUPED_BYTES_PER_TASK = 8 * 1024 * 1024
_UNKNOWN_SIZE_BYTES = 2**63 - 1
_TINY_INPUT_BYTES = 512 * 1024
_SMALL_INPUT_BYTES_PER_CORE = 8 * 1024 * 1024


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="adloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a materialized DataFrame is within ``max_rows`` and, cast to text, ``MAX_BROADCAST_BYTES``.

    Ids, labels and paths can be of any length, so the row count alone does not bound the size.
    """
    row_count, size_bytes = rows.agg(
        F.count("*"), F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    return row_count <= max_rows and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it passes :func:`fits_broadcast`.

    Spark cannot tell at planning time that an aggregate is small, and would shuffle the large side
    first. A DataFrame over the limits falls back to a shuffle join.
    """
    rows = materialize(rows)
    return rows.hint("broadcast") if fits_broadcast(rows, max_rows) else rows


def broadcast_if_files_small(rows: DataFrame) -> DataFrame:
    """Broadcast a subset or aggregate of a stored table if its files are small, regardless of Spark's threshold.

    Facts join to such tables on low-cardinality keys, so a shuffle join would be heavily skewed.
    """
    return (
        rows.hint("broadcast")
        if _estimate_input_bytes(rows) <= MAX_BROADCAST_FILE_BYTES
        else rows
    )


def repartition_if_small(
    rows: DataFrame, source_table: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Skip tiny and large inputs.

    A few megabytes of Parquet are read by a single task, regardless of uncompressed size. For a
    stream, the size is estimated from the ``source_table`` it reads.
    """
    parallelism = _get_default_parallelism(rows)
    size_bytes = _estimate_input_bytes(rows if source_table is None else source_table)
    return (
        rows.repartition(parallelism)
        if _TINY_INPUT_BYTES < size_bytes < parallelism * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``rows`` for a write partitioned by ``partition_cols``.

    Rebalancing writes one file per small partition and splits large ones across tasks. It would coalesce
    a small input into one task that writes every file sequentially, so small inputs are hash-partitioned.
    """
    if (
        _estimate_input_bytes(rows)
        < _get_default_parallelism(rows) * _SMALL_INPUT_BYTES_PER_CORE
    ):
        return rows.repartition(_get_default_parallelism(rows), *partition_cols)
    return rows.hint("rebalance", *partition_cols)


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], aggregations: int = 1
) -> DataFrame:
    """Shuffle once for ``aggregations`` consecutive high-cardinality aggregations that group by at least ``keys``.

    Each aggregation holds a task's groups in memory, so the partition count scales with input file size.
    By default, Spark would partially aggregate each whole file split, then use a fixed partition count.
    """
    num_partitions = math.ceil(
        aggregations * _estimate_file_bytes(rows) / GROUPED_BYTES_PER_TASK
    )
    return (
        rows.repartition(max(num_partitions, _get_default_parallelism(rows)), *keys)
        if num_partitions > 1
        else rows.repartition(*keys)
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _estimate_input_bytes(rows: DataFrame) -> int:
    return sum(source.stats().sizeInBytes() for source in _get_leaf_relations(rows))


def _estimate_file_bytes(rows: DataFrame) -> int:
    """Estimate the size of file sources only, because Spark's estimates for other sources are unreliable."""
    sizes = (
        source.stats().sizeInBytes()
        for source in _get_leaf_relations(rows)
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def _get_leaf_relations(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep a table's file splits stable across scans within the context, even if executors are added or removed."""
    return _temporary_conf_default(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one concurrent file writer per partition instead of sorting for partitioned writes within the context.

    A task that reaches ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    return _temporary_conf_default(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    is_already_set = spark.conf.get(setting, None) is not None
    if not is_already_set:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if not is_already_set:
            spark.conf.unset(setting)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
