"""Skew-resistant ordered scans: running totals, ranks and as-of joins.

A plain window sends all rows of a key to one task. These operators split the rows into consecutive
blocks instead. Each block is scanned independently, starting from a carry-in value computed from
one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adloom.runtime import broadcast_if_small, materialize

RANGE_BLOCK = "range_block"
_BLOCK = "_block"
_IS_ROW = "_is_row"
_BLOCK_PARTS = ("path", "block_start", "block_length")
# Each file block takes two numbers, so the broadcast is about 100 MB at this limit.
MAX_BROADCAST_BLOCKS = 2_000_000

Measure = tuple[Callable[[str], Column], Column]


def union_all(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` over the rows that come strictly earlier in ``order_by``.

    ``measures`` maps each new column to ``sum``, ``min`` or ``max`` and the value to aggregate; the
    column is null if no row precedes. ``block`` must be non-null and non-decreasing in ``order_by``
    order. ``initial_state`` optionally holds each key's aggregates from earlier data.

    ``df`` is read twice, so materialize it first if it is expensive or non-deterministic.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate(name).over(frame)
            for name, (aggregate, _) in measures.items()
        }

    values = {name: value for name, (_, value) in measures.items()}
    tagged = df.withColumns({_BLOCK: block, _IS_ROW: F.lit(True), **values})
    summaries = tagged.groupBy(*keys, _BLOCK).agg(
        *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items())
    )
    if initial_state is not None:
        summaries = summaries.unionByName(
            initial_state.select(*keys, *measures), allowMissingColumns=True
        )
    carry_ins = summaries.withColumns(
        aggregate_preceding(Window.partitionBy(*keys).orderBy(_BLOCK))
    )
    # A carry-in row has a null _IS_ROW, so it sorts first in its block and is aggregated like a data row.
    return (
        tagged.unionByName(carry_ins, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, _BLOCK).orderBy(_IS_ROW, *order_by)
            )
        )
        .filter(F.col(_IS_ROW))
        .drop(_BLOCK, _IS_ROW)
    )


def with_range_block(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a ``range_block`` for :func:`with_preceding_aggregates` when the sort order has no natural blocks.

    The blocks are range partitions, which are evenly sized regardless of the value distribution.
    Their boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE_BLOCK, F.spark_partition_id())
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Unmatched rows get nulls. ``right`` must be unique on keys and timestamp, and timestamps on both
    sides must be non-null. The sides are merged in time order per day, which avoids a join explosion.
    Pre-aggregate ``left`` if it is heavily skewed on keys and timestamp.
    """

    def forward_fill(window: WindowSpec) -> Column:
        return F.last("_change", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    day = F.to_date(left_time).alias(_BLOCK)
    is_left = F.col(_IS_ROW)
    payload = F.struct(
        right_time, *(name for name in right.columns if name not in (*keys, right_time))
    )
    changes = materialize(
        right.select(
            *keys, F.col(right_time).alias(left_time), payload.alias("_change")
        )
    ).select("*", day)
    left_rows = left.select("*", day, F.lit(True).alias(_IS_ROW))
    end_of_day = changes.groupBy(*keys, _BLOCK).agg(
        F.max_by("_change", left_time).alias("_change")
    )
    start_of_day = (
        union_all(
            [left_rows.select(*keys, _BLOCK, _IS_ROW).distinct(), end_of_day],
            fill_missing=True,
        )
        .withColumn(
            "_change",
            forward_fill(
                Window.partitionBy(*keys).orderBy(_BLOCK, is_left.asc_nulls_last())
            ),
        )
        .filter(is_left)
        .drop(_IS_ROW)
    )
    # The start-of-day row has a null timestamp, so it sorts first.
    return (
        union_all([left_rows, changes, start_of_day], fill_missing=True)
        .withColumn(
            "_change",
            forward_fill(Window.partitionBy(*keys, _BLOCK).orderBy(left_time, is_left)),
        )
        .filter(is_left)
        .select(*left.columns, "_change.*")
    )


def with_row_ids(stored: DataFrame, name: str) -> DataFrame:
    """Add consecutive row IDs, starting at 1, to a file-backed table, which may be filtered.

    A first pass counts the rows in each file block. A row's ID is its position in its block plus the
    row count of the preceding blocks. The data is never copied, sorted or shuffled, and a retried task
    assigns the same IDs. Evaluate the result within :func:`adloom.runtime.fixed_file_splits`; evaluation
    fails if the file splits differ from those that were counted.
    """
    block = F.xxhash64(
        F.spark_partition_id(), *(f"_metadata.file_{part}" for part in _BLOCK_PARTS)
    )
    indexed = stored.select(
        "*", block.alias("_file_block"), F.monotonically_increasing_id().alias(name)
    )
    sizes = materialize(
        indexed.groupBy("_file_block").agg(
            F.count("*").alias("_size"), F.min(name).alias("_first")
        )
    )
    measures = {"_before": (F.sum, F.col("_size"))}
    offsets = with_preceding_aggregates(
        sizes, [], hash_block("_file_block"), ["_file_block"], measures
    )
    shifts = offsets.selectExpr(
        "_file_block", "coalesce(_before, 0) - _first + 1 AS _shift"
    )
    shift = F.coalesce(
        "_shift",
        F.raise_error("The files were split differently when their rows were counted"),
    )
    joined = indexed.join(
        broadcast_if_small(shifts, MAX_BROADCAST_BLOCKS), "_file_block", "left"
    )
    return joined.select((F.col(name) + shift).alias(name), *stored.columns)


def hash_block(unique_key: Column | str, num_blocks: int = 1024) -> Column:
    """Hash a unique key to a block number, for rows that need a deterministic but arbitrary order."""
    return F.pmod(F.xxhash64(unique_key), F.lit(num_blocks))


def with_row_number(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a final report and number its rows from 1. Uses a single partition, so only suits small results."""
    return report.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    ).sortWithinPartitions("position")
