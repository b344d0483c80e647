"""Deduplicate line sequences by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the minimum hash in each window as a
fingerprint. Two copies of a sequence that spans a full window select the same line, so only positions
with shared fingerprints need to be compared. Long lines are also fingerprinted to catch duplicates
with many words in few lines. Uses only built-in Spark functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm import repeats
from adloom.llm.documents import join_document_results, document_key
from adloom.llm.expressions import WHITE_SPACE, index_range, let, text_or_empty, words
from adloom.operators.lookups import join_lookup
from adloom.runtime import materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 5
) -> DataFrame:
    """Remove duplicate line sequences from ``text``, keeping the first occurrence.

    To avoid chance matches, a sequence needs at least ``min_lines`` lines or ``min_words`` words (even in one line).

    Occurrences are ordered by document, then by position. Lines are split on line feeds, trimmed and
    compared by 64-bit hash. Blank lines are ignored when matching and are removed only inside a
    duplicate sequence. Adds a ``removed_lines`` column.

    Null text and text without duplicates are unchanged; fully duplicated text becomes empty.
    Duplicate rows are treated as one document and are not deduplicated against each other.
    """
    result_cols = {
        "text": _deduplicated_text(),
        "removed_lines": repeats.total_span_length(F.col("spans")),
    }
    return join_document_results(
        docs, find_duplicate_line_spans(docs, min_lines, min_words), result_cols
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 5
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, but add no column and drop rows that lose all their words."""
    has_words_left = F.col("spans").isNull() | _deduplicated_text().rlike(r"\S")
    return join_document_results(
        docs,
        find_duplicate_line_spans(docs, min_lines, min_words),
        {"text": _deduplicated_text()},
        keep=has_words_left,
    )


def find_duplicate_line_spans(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return each ``doc`` that duplicates earlier lines, with the duplicate ``spans`` as line number ranges."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    # A sequence shorter than a window can only reach min_words if one line has at least this many words.
    long_line_threshold = math.ceil(min_words / max(1, min_lines - 1))
    fingerprints = winnow(docs, min_lines, long_line_threshold)
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = join_lookup(fingerprints, shared_fingerprints, ["fingerprint"])
    return repeats.merge_spans(
        repeats.find_duplicate_spans(_extend_matches(matches, min_lines, min_words))
    )


def winnow(
    docs: DataFrame, window_size: int, long_line_threshold: float = math.inf
) -> DataFrame:
    """Return one row per line that has a window's minimum hash or at least ``long_line_threshold`` words.

    Each row contains ``doc``, the line's hash as ``fingerprint``, the ``hashes``, ``numbers`` and ``words`` of the
    lines that share a window with it, and its index ``at`` in those arrays. The input text is scanned once.
    """
    hashes, position = F.col("hashes"), F.col("place")

    def window_argmin(start: Column) -> Column:
        window_hashes = F.slice(hashes, start + 1, window_size)
        return (
            start
            + F.array_position(window_hashes, F.array_min(window_hashes)).cast("int")
            - 1
        )

    min_positions = F.transform(
        index_range(F.size(hashes) - window_size + 1), window_argmin
    )
    long_line_positions = F.filter(
        index_range(F.size(hashes)), lambda i: F.col("words")[i] >= long_line_threshold
    )
    selected = materialize(_hash_nonblank_lines(docs)).withColumn(
        "place", F.explode_outer(F.array_union(min_positions, long_line_positions))
    )
    offset = F.least(position, F.lit(window_size - 1))
    context_cols = (
        F.slice(name, position - offset + 1, offset + window_size).alias(name)
        for name in ("hashes", "numbers", "words")
    )
    return selected.filter(position.isNotNull()).select(
        "doc", hashes[position].alias("fingerprint"), offset.alias("at"), *context_cols
    )


def _hash_nonblank_lines(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc`` with ``hashes``, line ``numbers`` and word counts (``words``) for non-blank lines."""

    def build_line_metadata(lines: Column) -> Column:
        nonblank_lines = F.array_remove(lines, "")
        hashes = F.transform(nonblank_lines, lambda line: F.xxhash64(line))
        line_numbers = F.filter(index_range(F.size(lines)), lambda i: lines[i] != "")
        word_counts = F.transform(nonblank_lines, lambda line: F.size(words(line)))
        return F.array(
            F.struct(
                hashes.alias("hashes"),
                line_numbers.alias("numbers"),
                word_counts.alias("words"),
            )
        )

    trimmed_lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    return docs.select(document_key(), "text").select(
        "doc", F.inline(let(trimmed_lines, build_line_metadata))
    )


def _extend_matches(matches: DataFrame, window_size: int, min_words: int) -> DataFrame:
    """Extend each matched line to all enclosing full windows, and shorter spans with at least ``min_words`` words.

    Spans with equal content hashes are duplicates. A longer duplicate yields overlapping spans that are merged later.
    """
    hashes = F.col("hashes")
    line_numbers = F.col("numbers")

    def build_span(lookback: int, length: int) -> Column:
        positions = [F.col("at") + (i - lookback) for i in range(length)]
        span = F.struct(
            F.xxhash64(*(hashes[position] for position in positions)).alias("content"),
            line_numbers[positions[0]].alias("start"),
            (line_numbers[positions[-1]] + 1).alias("stop"),
        )
        if length < window_size:
            span = F.when(
                sum(F.col("words")[position] for position in positions) >= min_words,
                span,
            )
        return F.when((positions[0] >= 0) & (positions[-1] < F.size(hashes)), span)

    spans = F.array(
        *(
            build_span(lookback, length)
            for length in range(1, window_size + 1)
            for lookback in range(length)
        )
    )
    return matches.select("doc", F.inline(spans)).filter(F.col("start").isNotNull())


def _deduplicated_text() -> Column:
    deduplicated = F.array_join(
        repeats.remove_spans(F.split("text", "\n"), F.col("spans")), "\n"
    )
    return F.when(F.col("spans").isNull(), F.col("text")).otherwise(deduplicated)
