"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Merges are applied as a fold over the bytes of a word, with the ranks in a map literal. Frequent words are
encoded once for the whole corpus and broadcast as a bounded lookup table. Each document's distinct rare
words are encoded within its partition, so document text is never shuffled.
"""

import base64
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.llm.batches import to_list_array, slice_text_batches
from adloom.llm.expressions import index_range, large_literal, let, text_or_empty
from adloom.llm.word_cuts import SPLIT_PATTERN, segment_texts
from adloom.runtime import materialize

MAX_COMMON_WORD_BYTES = 32
_SPARK_HASH_SEED = 42
_FIRST_SIGN, _SIGN_BYTES = 0x10000, 4
# The lowest-ranked merges match so many words that applying them in order is cheaper than finding the best pair.
_MAX_INITIAL_MERGES = 48
_PARTIAL_ENCODING_SCHEMA = (
    "doc_id bigint, runs array<array<int>>, gaps array<int>, rare array<array<binary>>"
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    pairs = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode_documents(
    docs_df: DataFrame, ranks: Mapping[bytes, int], max_common_words: int = 500_000
) -> DataFrame:
    """Tokenize each row's text and return ``doc_id`` and the token ``ids``, without special tokens.

    At most ``max_common_words`` words of up to 32 bytes are broadcast; this limit does not affect the
    output. Null or empty text produces an empty array. Rows are encoded independently, regardless of id.
    """
    merge_table = MergeTable(ranks)
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    frequent_df = _get_frequent_words(texts_df, max_common_words).mapInArrow(
        _pretokenize_batches, "word string, matches array<binary>"
    )
    lookup_df = frequent_df.select(
        "word", _word_ids(F.col("matches"), merge_table).alias("ids")
    )
    broadcast_lookup = docs_df.sparkSession.sparkContext.broadcast(lookup_df.toArrow())
    pa.default_memory_pool().release_unused()
    partial_df = texts_df.mapInArrow(
        partial(_encode_common_words, broadcast_lookup), _PARTIAL_ENCODING_SCHEMA
    )

    def get_segment_ids(position: Column) -> Column:
        index = F.shiftright(position, 1)
        return F.when(position % 2 == 0, F.col("runs")[index]).otherwise(
            F.col("rare_ids")[F.col("gaps")[index]]
        )

    rare_ids = F.transform("rare", lambda pretokens: _word_ids(pretokens, merge_table))
    ids = F.flatten(
        F.transform(index_range(F.size("runs") + F.size("gaps")), get_segment_ids)
    )
    return partial_df.withColumn("rare_ids", with_pushdown_barrier(rare_ids)).select(
        "doc_id", with_pushdown_barrier(ids).alias("ids")
    )


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and unknown ids are skipped."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    vocab = large_literal(
        (token and base64.b64encode(token).decode() for token in tokens),
        "array<binary>",
    )
    # Spark can join only strings in one pass. It skips UTF-8 validation, so tokens with partial characters are safe.
    return F.array_join(
        F.transform(ids, lambda token: F.get(vocab, token)).cast("array<string>"), ""
    ).cast("binary")


class MergeTable:
    """Stores a vocabulary's ranked BPE merges as a map literal and applies them with a fold.

    During the fold, a word is a byte array with one symbol per token: a four-byte character whose code point
    increases with rank. A pair is therefore a slice of the array, and one ``replace`` merges all its occurrences
    from left to right. The number of steps is bounded by the distinct merges a word uses, however long it is.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )

        def to_symbols(tokens: Iterable[bytes]) -> str:
            return "".join(chr(_FIRST_SIGN + ranks[token]) for token in tokens)

        self._byte_signs = to_symbols(bytes([byte]) for byte in range(256))
        # Spark map lookups are linear scans, so hash the merges into many small buckets.
        self._mask = (1 << len(ranks).bit_length()) - 1
        buckets = [""] * (self._mask + 1)
        for token in ranks:
            if pair := _find_merge_pair(token, ranks):
                merge = to_symbols([token, *pair])
                buckets[
                    xxhash.xxh64_intdigest(merge[1:].encode(), _SPARK_HASH_SEED)
                    & self._mask
                ] += f"{merge} "
        bucket_maps = (
            {merge[1:]: merge for merge in bucket.split()} or None for bucket in buckets
        )
        self._rank_map = large_literal(bucket_maps, "array<map<string, string>>")

        def to_initial_symbols(tokens: Iterable[bytes]) -> str:
            return "".join(
                token.decode("latin-1") if len(token) == 1 else to_symbols([token])
                for token in tokens
            )

        self._opening = [
            (to_initial_symbols(pair), to_initial_symbols([token]))
            for token, pair in _iter_initial_merges(ranks)
        ]

    def apply(self, pretoken: Column) -> Column:
        """Return the token ids for one pre-token (a match of the split pattern), given as bytes."""
        symbols = F.decode(pretoken, "ISO-8859-1")
        for pair, merged in self._opening:
            symbols = F.replace(symbols, F.lit(pair), F.lit(merged))
        return F.aggregate(
            index_range(F.length(pretoken) - 1),
            _build_merge_state(
                F.translate(
                    symbols, bytes(range(256)).decode("latin-1"), self._byte_signs
                ),
                False,
            ),
            lambda state, _: F.when(state.is_done, state).otherwise(self._step(state)),
            lambda state: F.transform(
                _token_ngrams(state.word, 1),
                lambda symbol: F.ascii(symbol.cast("string")) - _FIRST_SIGN,
            ),
        )

    def _step(self, state: Column) -> Column:
        def lookup_merge(pair: Column) -> Column:
            return self._rank_map[F.xxhash64(pair).bitwiseAND(self._mask)][
                pair.cast("string")
            ]

        def apply_merge(merge: Column) -> Column:
            word = F.replace(
                state.word.cast("string"),
                F.substring(merge, 2, 2),
                F.substring(merge, 1, 1),
            )
            return F.when(
                merge.isNull(), _build_merge_state(state.word, True)
            ).otherwise(_build_merge_state(word, False))

        return let(
            F.array_min(F.transform(_token_ngrams(state.word, 2), lookup_merge)),
            apply_merge,
        )


def _iter_initial_merges(
    ranks: Mapping[bytes, int],
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield the lowest-ranked merges while each depends only on earlier ones, so they can be applied in order."""
    for token in heapq.nsmallest(
        _MAX_INITIAL_MERGES, (token for token in ranks if len(token) > 1), key=ranks.get
    ):
        pair = _find_merge_pair(token, ranks)
        if not pair or any(
            len(part) > 1 and ranks[part] > ranks[token] for part in pair
        ):
            return
        yield token, pair


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Recover the pair that merges into a token, if any. It is the same in every word, so rank files omit it."""
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        index = pair_ranks.index(min(pair_ranks))
        if pair_ranks[index] == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts if len(parts) == 2 else None


def _token_ngrams(word: Column, n: int) -> Column:
    """Return the token n-grams of a word, or the word itself if it has fewer than ``n`` tokens."""
    ngram_bytes = n * _SIGN_BYTES
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.length(word) - ngram_bytes + 1, F.lit(1)),
        F.lit(_SIGN_BYTES),
    )
    return F.transform(starts, lambda start: F.substring(word, start, ngram_bytes))


def _build_merge_state(word: Column, is_done: bool) -> Column:
    return F.struct(word.cast("binary").alias("word"), F.lit(is_done).alias("is_done"))


def _word_ids(pretokens: Column, merge_table: MergeTable) -> Column:
    return F.flatten(F.transform(pretokens, merge_table.apply))


def _get_frequent_words(texts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words that occur more than once."""
    counts_df = (
        texts_df.select("text")
        .mapInArrow(_count_words, "word string, uses bigint")
        .groupBy("word")
        .sum("uses")
    )
    repeated_df = counts_df.toDF("word", "uses").filter("uses > 1")
    # Log-scale frequency buckets, two per doubling: at most 128 regardless of the number of words.
    bucketed_df = materialize(
        repeated_df.select("word", F.floor(2 * F.log2("uses")).alias("band"))
    )
    selected_buckets, remaining = [], limit
    for bucket, word_count in sorted(
        bucketed_df.groupBy("band").count().collect(), reverse=True
    ):
        remaining -= word_count
        if remaining >= 0:
            selected_buckets.append(bucket)
    return bucketed_df.filter(F.col("band").isin(selected_buckets)).select("word")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        segmented = segment_texts(batch["text"])
        counts = pa.record_batch(
            {"word": segmented.words, "uses": np.bincount(segmented.codes)}
        )
        yield counts.filter(
            pc.less_equal(pc.binary_length(segmented.words), MAX_COMMON_WORD_BYTES)
        )


def _pretokenize_words(words: pa.Array) -> pa.ListArray:
    split = regex.compile(SPLIT_PATTERN).findall
    return pa.array([split(word) for word in words.to_pylist()], pa.list_(pa.binary()))


def _pretokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("matches", _pretokenize_words(batch["word"]))


def _encode_common_words(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document's common words as ``runs`` of ids, separated by ``gaps`` that index its ``rare`` words."""
    common_words = shared.value["word"].combine_chunks()
    empty_ids = pa.array([[]], shared.value["ids"].type)
    common_ids = pa.concat_arrays([*shared.value["ids"].chunks, empty_ids])
    for batch in slice_text_batches(batches):
        segmented = segment_texts(batch["text"])
        row_indices = np.arange(len(batch) + 1)
        # Build the hash table on the slice, which has fewer words than the broadcast lookup table.
        common_codes = (
            pc.index_in(common_words, segmented.words).fill_null(-1).to_numpy()
        )
        lookup_indices = np.full(len(segmented.words), len(common_words))
        lookup_indices[common_codes[common_codes >= 0]] = np.flatnonzero(
            common_codes >= 0
        )
        gap_positions = np.flatnonzero(
            (lookup_indices == len(common_words))[segmented.codes]
        )
        gap_rows = np.searchsorted(segmented.bounds, gap_positions, "right") - 1
        gap_offsets = np.searchsorted(gap_rows, row_indices)
        runs = segmented.spell_out(
            common_ids.take(lookup_indices),
            np.sort(np.concatenate((segmented.bounds, gap_positions))),
        )

        rare_keys, rare_indices = np.unique(
            gap_rows << 32 | segmented.codes[gap_positions], return_inverse=True
        )
        rare_offsets = np.searchsorted(rare_keys >> 32, row_indices)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "runs": to_list_array(gap_offsets + row_indices, runs),
                "gaps": to_list_array(
                    gap_offsets,
                    (rare_indices - rare_offsets[gap_rows]).astype(np.int32),
                ),
                "rare": to_list_array(
                    rare_offsets,
                    _pretokenize_words(segmented.words.take(rare_keys & 0xFFFFFFFF)),
                ),
            }
        )
