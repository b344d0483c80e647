"""Exact top-k inner product search using vector-approximation files (VA-files).

A VA-file (Weber, Schek and Blott, VLDB 1998) quantizes each vector to a grid cell. Scanning the cells
gives lower and upper bounds on every score. Exact vectors are then read in descending order of their
score's upper bound (the distance lower bound), until no remaining candidate can enter the top k.

Vectors are hash-partitioned into bounded-size blocks with one VA-file each, and queries are blocked the
same way. Each task searches one file for one query block, so neither side is ever broadcast or fully
loaded into memory.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.batches import concat_ranges
from adloom.runtime import materialize

_FILE_SCHEMA = "file int, width int, ids binary, cells binary, floors binary, ceilings binary, exact binary"
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_MAX_SCORE = 2**63 - 1
_BOUNDS_BATCH_SIZE = 1 << 21


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or not finite."""
    values = embedding.cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    cell_bits: int = 6,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Ties are broken by the smaller id, and a
    query with fewer than ``k`` candidates returns all of them. Each dimension is quantized into
    ``2 ** cell_bits`` cells, and a block holds about ``block_values`` components.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors are zero-padded, and scores saturate at the 64-bit limits. The result is empty
    if either input is empty. Other columns are ignored.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be at least 1 and cell_bits between 1 and 8")
    candidates, file_count = _assign_blocks(vectors, "file", block_values)
    query_blocks, query_block_count = _assign_blocks(
        queries, "query_block", block_values
    )

    def build_file(rows: pa.Table) -> pa.Table:
        return ApproximationFile.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows), cell_bits
        ).to_row(rows["file"][:1])

    def search_file(file_row: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(file_row) or not len(query_rows):
            return _HITS_SCHEMA.empty_table()
        file = ApproximationFile.from_row(file_row)
        return file.search(
            query_rows["vec_id"].to_numpy(),
            _to_padded_matrix(query_rows, file.width),
            k,
            skip_own_id,
        )

    files = candidates.groupBy("file").applyInArrow(build_file, _FILE_SCHEMA)
    file_tiles = files.withColumn(
        "query_block", _explode_range(query_block_count)
    ).groupBy("file", "query_block")
    query_tiles = query_blocks.withColumn("file", _explode_range(file_count)).groupBy(
        "file", "query_block"
    )
    hits = file_tiles.cogroup(query_tiles).applyInArrow(
        search_file, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ApproximationFile:
    """VA-file for one block of vectors: cell indices, per-cell minimum and maximum values, and exact vectors."""

    def __init__(
        self,
        ids: np.ndarray,
        cells: np.ndarray,
        floors: np.ndarray,
        ceilings: np.ndarray,
        exact: np.ndarray,
    ):
        self.ids = ids
        self.cells = cells
        self.floors = floors
        self.ceilings = ceilings
        self.exact = exact
        self.width = exact.shape[1]
        self.exact_reads = 0

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int
    ) -> "ApproximationFile":
        """Build a VA-file by quantizing each dimension into equal-frequency cells."""
        cell_count = 1 << cell_bits
        sorted_values = np.sort(vectors, axis=0)
        floors = sorted_values[np.arange(cell_count) * len(vectors) // cell_count]
        cells = np.stack(
            [
                np.searchsorted(edges, values, "right") - 1
                for edges, values in zip(floors.T, vectors.T)
            ],
            1,
        )
        ceilings = floors.copy()
        np.maximum.at(ceilings, (cells, np.arange(vectors.shape[1])), vectors)
        return cls(ids, cells.astype(np.uint8), floors, ceilings, vectors)

    def to_row(self, file_id: pa.ChunkedArray) -> pa.Table:
        """Serialize the file to a single row, with its arrays as binary columns."""
        binary_columns = {
            name: [getattr(self, name).tobytes()]
            for name in ("ids", "cells", "floors", "ceilings", "exact")
        }
        return pa.table(
            {
                "file": file_id,
                "width": pa.array([self.width], pa.int32()),
                **binary_columns,
            }
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "ApproximationFile":
        """Deserialize a row produced by :meth:`to_row` without copying its buffers."""

        def read_array(name: str, dtype: type = np.int64) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        arrays = (
            read_array("cells", np.uint8),
            read_array("floors"),
            read_array("ceilings"),
            read_array("exact"),
        )
        return cls(
            read_array("ids"),
            *(array.reshape(-1, row["width"][0].as_py()) for array in arrays)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> pa.Table:
        """Return the top ``k`` matches in this file for each query."""
        low, high = (
            np.take_along_axis(edge, self.cells, 0).astype(float)
            for edge in (self.floors, self.ceilings)
        )
        midpoints = (low + high) / 2
        # Pad by more than the floating-point rounding error so that the bounds hold for the exact integers.
        radii = (high - low) / 2 + (np.abs(low) + np.abs(high)) * 2.0**-30
        max_abs = (np.abs(midpoints) + radii).max(axis=0)
        clip_score = partial(np.clip, a_min=-float(_MAX_SCORE), a_max=float(_MAX_SCORE))

        hits = []
        batch_size = max(1, _BOUNDS_BATCH_SIZE // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            estimates = batch @ midpoints.T
            margins = np.abs(batch) @ radii.T
            may_overflow = np.abs(batch) @ max_abs >= 2.0**62
            for i, (lower_bounds, upper_bounds) in enumerate(
                zip(clip_score(estimates - margins), clip_score(estimates + margins))
            ):
                query_id = query_ids[start + i]
                query = queries[start + i]
                candidates = (
                    np.flatnonzero(self.ids != query_id)
                    if skip_own_id
                    else np.arange(len(self.ids))
                )
                if len(candidates) > k:
                    candidates = candidates[
                        upper_bounds[candidates]
                        >= np.partition(lower_bounds[candidates], -k)[-k]
                    ]
                ids, scores = self._refine(
                    query.astype(object) if may_overflow[i] else query,
                    candidates,
                    upper_bounds,
                    k,
                )
                hits.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
        )

    def _refine(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact scores for ``candidates`` by descending upper bound, stopping once the top ``k`` is final."""
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = k
        while len(candidates) and (
            len(scores) < k or upper_bounds[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            self.exact_reads += len(batch)
            batch_scores = np.clip(
                self.exact[batch] @ query, -_MAX_SCORE - 1, _MAX_SCORE
            ).astype(np.int64)
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores


def _assign_blocks(
    vectors: DataFrame, block_column: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a block id in ``block_column``, and the number of blocks."""
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    row_count, width = deduplicated.agg(F.count("*"), F.max(F.size("vector"))).first()
    block_count = max(1, math.ceil(row_count * (width or 1) / block_values))
    return (
        deduplicated.withColumn(
            block_column, F.pmod(F.xxhash64("vec_id"), F.lit(block_count)).cast("int")
        ),
        block_count,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_padded_matrix(rows: pa.Table, width: int | None = None) -> np.ndarray:
    """Convert the ``vector`` column to a zero-padded matrix, truncated to ``width`` if given."""
    vectors = rows["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 1)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :width]
