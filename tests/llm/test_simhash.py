import random
import re
from itertools import combinations

import pytest
import xxhash

from adloom.llm import jobs
from adloom.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_text,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_tuples, write_table


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    base = generate_random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É",
        "é",
        *(f"{base} {generate_random_text(rng, n)}" for n in range(25)),
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if distance(fingerprints[src], fingerprints[dst]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_connected_components(
            fingerprints, edges
        ).items()
    ]
    data_dir = write_table(
        tmp_path, "documents", "doc_id bigint, text string", enumerate(texts)
    )
    assert_same_rows(
        collect_tuples(jobs.group_near_duplicates(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 2048), (3, 8), (1, 8), (5, 2048)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, many_partitions, max_distance, max_bucket
):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(12):
        centre, bits = rng.getrandbits(64), rng.choice(
            [range(64), range(30), range(40, 64)]
        )
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            for _ in range(25)
        }
    signed = [value - 2**63 for value in fingerprints]
    edges = collect_tuples(
        find_near_duplicate_edges(
            make_df(spark, "fingerprint bigint", zip(signed)), max_distance, max_bucket
        )
    )
    expected_edges = [
        pair for pair in combinations(signed, 2) if distance(*pair) <= max_distance
    ]
    assert expected_edges and brute_force_connected_components(
        signed, edges
    ) == brute_force_connected_components(signed, expected_edges)


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_random_text(random.Random(1), 200_000)
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (9, "A B C"),
        (None, "a b c"),
        (None, "only"),
        (2, None),
        (3, " "),
    ]
    deduplicated = drop_near_duplicates(
        make_corpus(spark, [*rows, (7, long_text), (8, f"{long_text} more")])
    )
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        collect_tuples(deduplicated, "doc_id", "text"),
        [(5, "a b c"), (None, "only"), (2, None), (7, long_text)],
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
