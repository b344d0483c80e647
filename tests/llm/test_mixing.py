import random
from collections import Counter, defaultdict

import pytest

from adloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import make_corpus
from tests.support import assert_same_rows, make_df, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_word_budget(budget: float, weights: dict, sizes: dict) -> dict:
    """Allocate the word budget by weight, capping each source at three times its size and redistributing the excess."""
    allocations = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 3 * sizes[source]
        for source, allocation in allocations.items()
        if allocation > 3 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | allocate_word_budget(budget - sum(capped.values()), uncapped_weights, sizes)
        if capped
        else allocations
    )


def test_sources_reach_capped_targets_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    counts = {"Z": 600, "a": 200, "b": 5, "é": 50, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_corpus(
        spark,
        [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)],
        SCHEMA,
    )
    weights = assign_cyclic_weights(docs, (1.0, 2.0, 3.0))
    assert dict(collect_tuples(weights)) == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}

    columns = ("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    rows = collect_tuples(plan_mix(docs, weights, fan_in=16), *columns)
    assert_same_rows(
        collect_tuples(plan_mix(docs.repartition(5), weights, fan_in=16), *columns),
        rows,
    )
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, size, _, _, _, sampled_words in rows:
        sizes[source] += size
        sampled_sizes[source] += sampled_words
    targets = allocate_word_budget(sizes.total(), dict(collect_tuples(weights)), sizes)
    assert (
        sum(targets.values()) == pytest.approx(sizes.total())
        and targets["b"] == 3 * sizes["b"]
    )
    for _, source, size, source_size, target, copies, sampled_words in rows:
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
        assert abs(copies - target / source_size) < 1 and sampled_words == copies * size
        assert abs(sampled_sizes[source] - target) <= 20


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = make_corpus(
        spark,
        [(doc_id, "w " * (1, 5, 30)[doc_id % 3], "s") for doc_id in range(6000)],
        SCHEMA,
    )
    copies_by_size = defaultdict(list)
    for size, count in collect_tuples(
        plan_mix(docs, make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0)]), total_share=0.3),
        "size",
        "copies",
    ):
        copies_by_size[size].append(count)
    assert [sum(counts) / 2000 for counts in copies_by_size.values()] == pytest.approx(
        [0.3] * 3, abs=0.035
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c " * 100_000, "s")]
    rows += [(2, None, "s"), (3, "", "t"), (1, "a b", "u")]
    docs = make_corpus(spark, rows, SCHEMA)
    mixed = mix_sources(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0), ("t", 1.0), ("u", None)]),
        total_share=9,
        max_copies=2,
    )
    assert mixed.columns == docs.columns
    assert_same_rows(collect_tuples(mixed, "doc_id", "text", "source"), rows[:3] * 2)


def test_empty_input_returns_empty_result(spark):
    docs = make_corpus(spark, [], SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, (1.0,))).isEmpty()
