"""Resample sources to target weights using pivotal sampling (dependent rounding).

All documents in a source share a sampling rate, such as 1.4. The integer part is the base copy count, and the
fractional part is the probability of one extra copy. Independent draws would randomly deviate from the target.
The pivotal method (Deville and Tillé, Biometrika 1998) instead randomly transfers word allocation between two
undecided documents until one is fully selected or rejected, preserving their inclusion probabilities and word total.

Sampling runs as a tree reduction. Each node resolves a bounded number of documents and passes the remaining
undecided one to its parent, so no source is collected into a single task. Uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.documents import join_document_results, document_key
from adloom.llm.expressions import text_or_empty, words
from adloom.operators.lookups import join_lookup
from adloom.operators.scans import (
    RANGE_BLOCK,
    with_range_block,
    union_all,
    with_preceding_aggregates,
)
from adloom.runtime import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (sampled words) to each row.

    ``weights`` has ``source`` and ``weight`` columns. The word budget is ``total_share`` of the corpus, split across
    sources by weight. Each target is capped at ``max_copies`` times the source size, and any excess is redistributed
    to the other sources. A source's sampled word count is within half a document of its target, because the last
    undecided document is rounded to the nearest copy count. The result depends on ``seed`` but not on partitioning
    or row order.

    Null is treated as its own source. Sources without a positive weight are excluded. Null or blank text gets
    zero copies. Duplicate rows all count towards the totals and get the same number of copies.
    """
    plan = _compute_copy_counts(docs, weights, total_share, max_copies, seed, fan_in)
    result_cols = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return join_document_results(
        docs,
        plan,
        result_cols | {"taken": F.col("size") * F.col("copies")},
        _sampling_key(),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Resample ``docs``, replicating each row unchanged according to its copy count from :func:`plan_mix`."""
    plan = (
        _compute_copy_counts(docs, weights, total_share, max_copies, seed, fan_in)
        .filter("copies > 0")
        .select("doc", "copies")
    )
    sampled = docs.select(_sampling_key(), F.struct("*").alias("row")).join(plan, "doc")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    sources = with_range_block(docs.select("source").distinct(), sort_order)
    ranked = with_preceding_aggregates(
        sources, [], F.col(RANGE_BLOCK), [sort_order], {"before": (F.sum, F.lit(1))}
    )
    weight_index = (F.coalesce("before", F.lit(0)) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", F.array(*map(F.lit, weight_cycle))[weight_index].alias("weight")
    )


def _sampling_key() -> Column:
    return F.struct(
        document_key(), F.col("source").cast("string").alias("source")
    ).alias("doc")


def _null_safe_source_key(source: Column) -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(source.cast("string").alias("source")).alias("group")


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per document and source, with the number of ``copies`` to sample."""
    if total_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "total_share must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    doc_sizes = docs.select(
        _sampling_key(), F.size(words(text_or_empty())).cast("bigint").alias("size")
    )
    sampling_units = materialize(
        doc_sizes.groupBy("doc", "size").agg(F.sum("size").alias("mass"))
    ).select("*", _null_safe_source_key(F.col("doc.source")))
    source_weights = weights.groupBy(_null_safe_source_key(F.col("source"))).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sampling_units.groupBy("group")
        .agg(
            F.sum("mass").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        .join(
            source_weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf)),
            "group",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    total_words, max_leaves = sources.agg(F.sum("source_size"), F.max("leaves")).first()
    cap = (F.col("source_size") * max_copies).cast("double")
    target = F.least(
        cap,
        F.col("weight")
        * _solve_words_per_weight(sources, cap, total_share * (total_words or 0)),
    )
    units_with_targets = join_lookup(
        sampling_units, sources.withColumn("target", target), ["group"]
    )

    rate = F.when(F.col("mass") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    entry = F.struct(
        "doc", "mass", (F.col("mass") * (rate - F.floor(rate))).alias("held")
    ).alias("entry")
    leaf = F.pmod(F.xxhash64(F.lit(seed), "doc"), F.col("leaves")).alias("node")
    undecided = units_with_targets.filter(rate != F.floor(rate)).select(
        "group", leaf, entry
    )
    rounded_up = _run_pivotal_sampling(
        undecided, max_leaves or 1, fan_in, seed
    ).withColumn("extra", F.lit(1))
    copies = (F.floor(rate) + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")
    return units_with_targets.join(rounded_up, "doc", "left").select(
        "doc", "size", "source_size", "target", copies
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit weight by water-filling, redistributing the excess from capped sources."""
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * words_per_weight < cap
        agg_exprs = (
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.sum(F.when(~is_uncapped, cap)),
        )
        n_uncapped, uncapped_weight, capped_words = (
            sources.filter("weight > 0").agg(*agg_exprs).first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _run_pivotal_sampling(
    undecided: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``doc`` of each entry that is rounded up. An entry's inclusion probability is ``held / mass``."""
    selected_by_level = []
    while True:
        entries = F.sort_array(F.collect_list("entry")).alias("entries")
        outcome = _pivotal_sampling_round(
            F.col("entries"), seed, len(selected_by_level)
        ).alias("outcome")
        node_results = materialize(
            undecided.groupBy("group", "node")
            .agg(entries)
            .select("group", "node", outcome)
        )
        selected_by_level.append(
            node_results.select(F.explode("outcome.winners").alias("doc"))
        )
        parent = F.floor(F.col("node") / fan_in).alias("node")
        undecided = node_results.select(
            "group", parent, F.col("outcome.holder").alias("entry")
        )
        if n_nodes == 1:
            return union_all(
                [
                    *selected_by_level,
                    undecided.filter("2 * entry.held >= entry.mass").select(
                        "entry.doc"
                    ),
                ]
            )
        n_nodes = math.ceil(n_nodes / fan_in)


def _pivotal_sampling_round(entries: Column, seed: int, tree_level: int) -> Column:
    """Reduce ``entries`` pairwise to the selected documents (``winners``) and one undecided entry (``holder``)."""

    def build_state(pivot: Column, allocation: Column, selected: Column) -> Column:
        entry = F.struct(
            pivot.doc.alias("doc"), pivot.mass.alias("mass"), allocation.alias("held")
        )
        return F.struct(entry.alias("holder"), selected.alias("winners"))

    def resolve_pair(acc: Column, candidate: Column) -> Column:
        pivot = acc.holder
        pair_total = pivot.held + candidate.held

        def max_transfer(recipient: Column) -> Column:
            return F.least(recipient.mass, pair_total) - recipient.held

        def transfer(recipient: Column, donor: Column) -> Column:
            rounded_up_state = build_state(
                donor,
                pair_total - recipient.mass,
                F.array_append(acc.winners, recipient.doc),
            )
            return F.when(pair_total >= recipient.mass, rounded_up_state).otherwise(
                build_state(recipient, pair_total, acc.winners)
            )

        # Choose the recipient with a probability that preserves each entry's expected word allocation.
        uniform_draw = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(tree_level), candidate.doc), 11
            )
            / 2.0**53
        )
        pivot_is_recipient = uniform_draw * (
            max_transfer(pivot) + max_transfer(candidate)
        ) < max_transfer(candidate)
        return F.when(pivot_is_recipient, transfer(pivot, candidate)).otherwise(
            transfer(candidate, pivot)
        )

    first = entries[0]
    empty_selection = F.slice(entries.doc, 1, 0)
    return F.aggregate(
        F.slice(entries, 2, F.size(entries)),
        build_state(first, first.held, empty_selection),
        resolve_pair,
    )
