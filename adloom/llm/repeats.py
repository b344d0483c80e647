"""Find, merge and remove document spans that duplicate earlier text.

A span is a half-open range ``[start, stop)`` of zero-based line or word offsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.expressions import index_range, let
from adloom.operators.lookups import join_lookup

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose content also occurs earlier, given ``(content, doc, start, stop)`` rows.

    Each occurrence is joined only to the first one, so a passage shared by n documents produces n joined rows.
    ``spans`` is read more than once.
    """
    position = F.struct("doc", "start")
    first_occurrences = (
        spans.groupBy("content")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter(F.col("first") != F.col("last"))
        .drop("last")
    )
    return (
        join_lookup(spans, first_occurrences, ["content"])
        .filter(position != F.col("first"))
        .select("doc", "start", "stop")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc``.

    The longest span at each start offset must not end before any span that starts earlier. Spans are
    deduplicated as they are collected, so group size is bounded by document length even with duplicate rows.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        opening_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span.start > F.get(sorted_spans, i - 1).stop),
        )
        closing_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == F.size(sorted_spans) - 1)
            | (span.stop < F.get(sorted_spans, i + 1).start),
        )
        return F.zip_with(
            opening_spans,
            closing_spans,
            lambda first, last: F.struct(first.start, last.stop),
        ).cast(SPANS_TYPE)

    spans_by_doc = spans.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    )
    return spans_by_doc.withColumn("spans", merge_sorted(F.col("spans")))


def total_span_length(spans: Column) -> Column:
    """Return the number of items covered by the merged spans, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(spans, zero, lambda acc, span: acc + span.stop - span.start), zero
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the array items that are not covered by any span."""
    removed_indices = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.stop - 1))
    )
    return let(
        items,
        lambda arr: F.transform(
            F.array_except(index_range(F.size(arr)), removed_indices), lambda i: arr[i]
        ),
    )
