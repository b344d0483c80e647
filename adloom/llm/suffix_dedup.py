"""Remove long passages that duplicate earlier text, using a word-level sparse suffix array.

1. For each window of ``min_words`` words, sample only the suffix at its minimizer: the position
   whose next block of words has the smallest hash. Duplicate passages yield the same suffixes, and
   about one position in seventeen is sampled (Grabowski and Raniszewski, "Sampled suffix array with
   minimizers", 2017).
2. Range-partition and sort the suffixes by the Karp-Rabin fingerprints of their word blocks, using
   enough blocks to cover a window. The sort key includes the document, so occurrences of a frequent
   passage can span multiple partitions, which avoids skew.
3. Compare adjacent suffixes. If a suffix matches its predecessor in every block and in its left
   context, all of its windows are duplicates.
4. A suffix that shares only a prefix with an adjacent one is at the boundary of a duplicate passage.
   Extend its match left and right, word by word, to find the exact boundary.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm import repeats
from adloom.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
    hash_words,
)
from adloom.llm.documents import KEY_TYPE, join_document_results, document_key
from adloom.llm.expressions import text_or_empty
from adloom.runtime import materialize

_BLOCKS = ("block_1", "block_2", "block_3")
_SUFFIX_SCHEMA = (
    "block_1 bigint, block_2 bigint, block_3 bigint, lead bigint, id bigint, digest bigint, "
    "position int, before int, windows int"
)
_MATCH_SCHEMA = "id bigint, digest bigint, start int, windows int, is_whole boolean"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_POSITION_MASK = 0xFFFFFFFF


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that also starts at an earlier position.

    The earlier position may be in a previous document or in the same one, so the first occurrence is kept.
    Words are split on ASCII whitespace and compared verbatim using 64-bit fingerprints. Each word is removed
    with its trailing whitespace. Adds ``removed_words`` and ``removed_spans``, whose ``start`` and ``stop``
    are zero-based word offsets into the original text.

    Null texts and texts with no such passage are unchanged; a fully duplicated text loses all its words.
    Duplicate rows are treated as one document and are not deduplicated against each other.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    sort_keys = (*_BLOCKS, "lead", "id", "digest", "position")
    suffixes = texts.mapInArrow(
        partial(_select_minimizer_suffixes, min_words), _SUFFIX_SCHEMA
    )
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    raw_matches = suffix_array.mapInArrow(
        partial(_compare_adjacent_suffixes, min_words), _MATCH_SCHEMA
    )
    matches = _checkpoint_and_free_shuffles(raw_matches).withColumn(
        "doc", F.struct("id", "digest")
    )

    stop = F.col("start") + F.col("windows") + min_words - 1
    full_matches = matches.filter("is_whole").select("doc", "start", stop.alias("stop"))
    partial_matches = matches.filter("NOT is_whole")
    partial_matches_by_doc = partial_matches.groupBy("doc").agg(
        F.collect_set(F.struct("start", "windows")).alias("edges")
    )
    extensions = texts.join(partial_matches_by_doc, "doc").mapInArrow(
        partial(_extend_partial_matches, min_words),
        f"content bigint, doc {KEY_TYPE}, start int, stop int",
    )
    duplicate_spans = repeats.merge_spans(
        full_matches.unionByName(
            repeats.find_duplicate_spans(_checkpoint_and_free_shuffles(extensions))
        )
    )

    spans = F.col("spans")
    remaining_words = repeats.remove_spans(
        F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0), spans
    )
    deduplicated_text = F.concat(
        F.regexp_extract("text", r"^\s*", 0), F.array_join(remaining_words, "")
    )
    result_columns = {
        "text": F.when(spans.isNull(), F.col("text")).otherwise(deduplicated_text),
        "removed_words": repeats.total_span_length(spans),
        "removed_spans": F.coalesce(spans, F.array().cast(repeats.SPANS_TYPE)),
    }
    return join_document_results(docs, duplicate_spans, result_columns)


def _checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate result and free its large shuffles without waiting for garbage collection."""
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


class _WordRangeHasher:
    """Rolling hash over the concatenated words of a batch of texts. Fingerprints any word range in constant time."""

    def __init__(self, texts: pa.Array):
        hashes = [hash_words(text) for text in texts.to_pylist()]
        self.counts = np.array([len(word_hashes) for word_hashes in hashes])
        self.bounds = sizes_to_offsets(self.counts)
        self.total = self.bounds[-1]
        powers = np.cumprod(np.full(self.total, _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(np.concatenate(hashes) * powers))
        )
        self._inverse_powers = np.cumprod(
            np.full(self.total + 1, _HASH_BASE_INVERSE, np.uint64)
        )

    def fingerprint(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (
            (self._sums[stop] - self._sums[start]) * self._inverse_powers[start]
        ).view(np.int64)


def _words_per_block(min_words: int) -> int:
    return -(-min_words // len(_BLOCKS))


def _sliding_window_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the upper 32 bits."""
    minima = (values & ~_POSITION_MASK) | np.arange(len(values))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return minima & _POSITION_MASK


def _select_minimizer_suffixes(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per minimizer, with its window count (``windows``) and offset in the first window (``before``)."""
    block_size = _words_per_block(min_words)
    for batch in slice_text_batches(batches):
        hasher = _WordRangeHasher(batch["text"])
        window_starts = concat_ranges(
            hasher.bounds[:-1], np.maximum(hasher.counts - min_words + 1, 0)
        )
        block_starts = np.arange(hasher.total - block_size + 1)
        minimizers = _sliding_window_argmin(
            hasher.fingerprint(block_starts, block_starts + block_size),
            min_words - block_size + 1,
        )[window_starts]
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
        positions, first_window_starts = (
            minimizers[run_starts],
            window_starts[run_starts],
        )
        row_indices = np.searchsorted(hasher.bounds, positions, "right") - 1
        block_bounds = [
            np.minimum(positions + i * block_size, hasher.bounds[row_indices + 1])
            for i in range(len(_BLOCKS) + 1)
        ]
        doc_keys = batch["doc"].take(row_indices)
        yield pa.record_batch(
            {
                **dict(
                    zip(
                        _BLOCKS, map(hasher.fingerprint, block_bounds, block_bounds[1:])
                    )
                ),
                "lead": hasher.fingerprint(first_window_starts, positions),
                "id": doc_keys.field("id"),
                "digest": doc_keys.field("digest"),
                "position": (positions - hasher.bounds[row_indices]).astype(np.int32),
                "before": (positions - first_window_starts).astype(np.int32),
                "windows": np.diff(run_starts, append=len(minimizers)).astype(np.int32),
            }
        )


def _compare_adjacent_suffixes(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of sorted suffixes that are confirmed duplicates (``is_whole``) or candidate duplicates."""
    num_blocks = len(_BLOCKS)
    block_size = _words_per_block(min_words)
    for batch in filter(len, batches):
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        equals_prev = {
            name: np.append(False, values[1:] == values[:-1])
            for name, values in columns.items()
        }
        common_blocks = np.logical_and.accumulate(
            [equals_prev[name] for name in _BLOCKS]
        ).sum(axis=0)
        is_full_match = (common_blocks == num_blocks) & equals_prev["lead"]
        is_same_position = (
            equals_prev["id"] & equals_prev["digest"] & equals_prev["position"]
        )
        window_counts = np.where(
            is_full_match & ~is_same_position, columns["windows"], 0
        )

        # A suffix's longest common prefix (LCP) is with an adjacent suffix. Assume the maximum at batch boundaries.
        run_starts = np.flatnonzero(~is_full_match)
        boundary_lcp = np.concatenate(
            ([num_blocks], common_blocks[run_starts[1:]], [num_blocks])
        )
        max_lcp = np.maximum(boundary_lcp[:-1], boundary_lcp[1:])
        max_windows = (
            columns["before"][run_starts] + (max_lcp + 1) * block_size - min_words
        )
        window_counts[run_starts] = np.where(
            max_lcp > 0, np.minimum(columns["windows"][run_starts], max_windows), 0
        )

        starts = columns["position"] - columns["before"]
        matches = {
            "id": columns["id"],
            "digest": columns["digest"],
            "start": starts,
            "windows": window_counts,
        }
        yield pa.record_batch(matches | {"is_whole": is_full_match}).filter(
            window_counts > 0
        )


def _extend_partial_matches(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each partially matched suffix into all of its candidate windows and fingerprint each window."""
    for batch in slice_text_batches(batches):
        hasher = _WordRangeHasher(batch["text"])
        partial_matches = batch["edges"].flatten()
        window_counts = partial_matches.field("windows").to_numpy()
        starts = concat_ranges(
            partial_matches.field("start").to_numpy(), window_counts
        ).astype(np.int32)
        row_indices = np.repeat(
            np.repeat(np.arange(len(batch)), batch["edges"].value_lengths()),
            window_counts,
        )
        fingerprints = hasher.fingerprint(
            hasher.bounds[row_indices] + starts,
            hasher.bounds[row_indices] + starts + min_words,
        )
        yield pa.record_batch(
            {
                "content": fingerprints,
                "doc": batch["doc"].take(row_indices),
                "start": starts,
                "stop": starts + min_words,
            }
        )
