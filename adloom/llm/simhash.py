"""Group near-duplicate documents by SimHash fingerprints, matched through deletion variants.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance d differ by at most
one bit in some segment. Each segment is indexed once per bit, with that bit as a wildcard. Near-duplicate
fingerprints then share a signature, and segments are twice as long as exact matching would allow.

Only distinct fingerprints are indexed, so exact duplicates share a single entry. Oversized signature buckets
are split recursively in the same way, on the bits that the signature has not used yet.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.batches import sizes_to_offsets
from adloom.llm.documents import document_key
from adloom.llm.expressions import large_literal, text_or_empty
from adloom.operators.components import connected_components
from adloom.operators.lookups import join_lookup
from adloom.operators.scans import union_all
from adloom.runtime import materialize

_ALL_BITS = -1
_MASK_PATTERN_TYPE = "struct<segment: bigint, fixed: bigint, is_lowest: boolean>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, document key ``doc``, ``fingerprint``, ``component_id`` and ``is_first``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id``
    is the smallest id in the document's connected component, and ``is_first`` flags the earliest document in
    each component. ``max_bucket`` caps the number of fingerprints compared pairwise in a bucket and does not
    affect the result.

    Null and blank texts have fingerprint 0 and are matched like any other. A component in which no row has
    an id has a null ``component_id``. Duplicate rows each get their document's result.
    """
    fingerprinted = materialize(
        docs.select(
            "doc_id",
            document_key(),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    min_key_aggs = (F.min("doc_id").alias("doc_id"), F.min("doc").alias("doc"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(*min_key_aggs)
    )
    roots = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, max_bucket
        )
    )
    with_roots = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    first_docs = (
        with_roots.groupBy("root")
        .agg(*min_key_aggs)
        .toDF("root", "component_id", "first")
    )
    groups = join_lookup(
        with_roots.select("fingerprint", "root"), first_docs, ["root"]
    ).drop("root")
    is_first = (F.col("doc") == F.col("first")).alias("is_first")
    return join_lookup(fingerprinted, groups, ["fingerprint"]).select(
        "doc_id", "doc", "fingerprint", "component_id", is_first
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the earliest document in each near-duplicate group, returning it once even if its row is duplicated."""
    first_doc_keys = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return (
        keyed_docs.join(first_doc_keys, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the signed 64-bit SimHash fingerprint of a non-null text.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, after ASCII
    lowercasing. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(content.as_py()) for content in texts),
                "<i8",
            )
        )

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return ``(one, other)`` edges over distinct fingerprints with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance < 64 or max_bucket < 2:
        raise ValueError(
            "max_distance must be between 0 and 63 and max_bucket at least 2"
        )
    signature_columns = ["mask", "unused", "value"]
    to_split = fingerprints.select(
        "fingerprint",
        _bigint_literal(0).alias("mask"),
        _bigint_literal(_ALL_BITS).alias("unused"),
    )
    buckets, unused_masks = [], [_ALL_BITS]
    while unused_masks:
        variants = _generate_signatures(to_split, unused_masks, max_distance)
        shared_signatures = materialize(
            _find_shared_signatures(variants, signature_columns)
        )
        members = join_lookup(
            variants.drop("is_lowest"), shared_signatures, signature_columns
        )
        needs_split = (F.col("members") > max_bucket) & (F.col("unused") != 0)
        buckets.append(
            members.filter(~needs_split)
            .groupBy(signature_columns)
            .agg(F.collect_set("fingerprint").alias("bucket"))
        )
        to_split = (
            members.filter(needs_split)
            .select("fingerprint", "mask", "unused")
            .distinct()
        )
        unused_masks = [
            row.unused
            for row in shared_signatures.filter(needs_split)
            .select("unused")
            .distinct()
            .collect()
        ]
    candidates = union_all(buckets).select("bucket")
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "one bigint, other bigint"
    )


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _iter_mask_patterns(unused_mask: int, max_distance: int) -> Iterator[dict]:
    """Split the unused bits into segments and yield the ``segment`` and ``fixed`` masks for each wildcard bit."""
    bits = np.left_shift(np.int64(1), np.arange(64))
    for segment in np.array_split(bits[bits & unused_mask != 0], max_distance // 2 + 1):
        if not len(segment):
            # Too few bits remain to guarantee a matching segment, so leave the bucket unsplit.
            yield {"segment": unused_mask, "fixed": 0, "is_lowest": True}
        for i, wildcard in enumerate(segment):
            yield {
                "segment": int(segment.sum()),
                "fixed": int(segment.sum() ^ wildcard),
                "is_lowest": i == 0,
            }


def _generate_signatures(
    fingerprints: DataFrame, unused_masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each fingerprint into its signatures: the ``mask`` of bits that must match and their ``value``."""
    patterns = large_literal(
        [list(_iter_mask_patterns(unused, max_distance)) for unused in unused_masks],
        f"array<array<{_MASK_PATTERN_TYPE}>>",
    )
    row_patterns = patterns[
        F.array_position(large_literal(unused_masks, "array<bigint>"), F.col("unused"))
        - 1
    ]
    mask = F.col("mask").bitwiseOR(F.col("fixed"))
    # Each row explodes into dozens, so set an explicit partition count to stop AQE from coalescing by input size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.repartition(num_partitions, "fingerprint")
        .select("*", F.inline(row_patterns))
        .select(
            "fingerprint",
            "is_lowest",
            mask.alias("mask"),
            F.col("unused").bitwiseXOR(F.col("segment")).alias("unused"),
            F.col("fingerprint").bitwiseAND(mask).alias("value"),
            (
                F.col("fingerprint").bitwiseAND(
                    F.col("segment").bitwiseXOR(F.col("fixed"))
                )
                != 0
            ).alias("wildcard"),
        )
    )


def _find_shared_signatures(
    variants: DataFrame, signature_columns: list[str]
) -> DataFrame:
    """Return the signatures shared by multiple fingerprints, with the bucket size in ``members``.

    Fingerprints with an identical segment share all of its variants. Unless they differ in the wildcard bit,
    only the segment's lowest variant is needed to put them in the same bucket.
    """
    is_needed = F.bool_or("is_lowest") | (
        F.bool_or("wildcard") & ~F.bool_and("wildcard")
    )
    signature_counts = variants.groupBy(signature_columns).agg(
        F.count("*").alias("members"), is_needed.alias("is_needed")
    )
    return signature_counts.filter("members > 1 AND is_needed").drop("is_needed")


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and link each fingerprint to its component's minimum in the batch."""
    for batch in batches:
        bucket_sizes = batch["bucket"].value_lengths().to_numpy()
        values = batch["bucket"].flatten().to_numpy()
        nodes, node_ids = np.unique(values, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_ends = np.repeat(sizes_to_offsets(bucket_sizes)[1:], bucket_sizes)
        indices, offset = np.arange(len(values)), 1
        while len(indices := indices[indices + offset < bucket_ends[indices]]):
            matches = indices[
                np.bitwise_count(
                    (values[indices] ^ values[indices + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = _union_components(
                roots, node_ids[matches], node_ids[matches + offset]
            )
            offset = offset + 1
        yield pa.record_batch({"one": nodes, "other": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges ``(src[i], dst[i])`` and return the smallest node in each node's component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
