import random
import re

import pytest

from adloom.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    generate_random_text,
    find_repeated_ngram_starts,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def assert_matches_brute_force(spark, texts: list[str], min_words: int) -> None:
    result = remove_repeated_passages(make_corpus(spark, enumerate(texts)), min_words)
    rows = sorted(
        collect_tuples(result, "doc_id", "text", "removed_words", "removed_spans")
    )
    expected = find_repeated_ngram_starts(
        [split_words(text) for text in texts], min_words
    )
    assert any(expected)
    for (_, text, count, spans), original, starts in zip(
        rows, texts, expected, strict=True
    ):
        removed = {pos for start in starts for pos in range(start, start + min_words)}
        assert [
            pos for span in spans for pos in range(span["start"], span["stop"])
        ] == sorted(removed)
        assert count == len(removed)
        assert text == "".join(
            word
            for pos, word in enumerate(re.findall(r"\S+\s*", original))
            if pos not in removed
        )


@pytest.mark.parametrize("min_words", [2, 13])
def test_two_word_vocabulary_matches_brute_force(spark, many_partitions, min_words):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, min_words)


def test_removes_frequent_passage_excerpts_at_exact_boundaries(spark, many_partitions):
    rng = random.Random(1)
    passage = generate_random_text(rng, 140).split()
    excerpts = (
        " ".join(passage[start : start + rng.randint(45, 70)])
        for start in rng.choices(range(70), k=150)
    )
    texts = [
        f"{generate_random_text(rng, rng.randint(1, 60))}\n{excerpt}  {generate_random_text(rng, rng.randint(0, 60))}"
        for excerpt in excerpts
    ]
    long_text = generate_random_text(rng, 100_000)
    assert_matches_brute_force(
        spark, [*texts, "again " * 300, long_text, f"{long_text} end"], 50
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " a\tb\nc d"),
        (None, "a b c"),
        (3, None),
        (4, ""),
        (5, "a b C"),
    ]
    result = remove_repeated_passages(make_corpus(spark, rows), 3)
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_words",
        "removed_spans",
    ]
    unchanged = [
        (1, "a b c", 0),
        (1, "a b c", 0),
        (3, None, 0),
        (4, "", 0),
        (5, "a b C", 0),
    ]
    assert_same_rows(
        collect_tuples(result, "doc_id", "text", "removed_words"),
        [*unchanged, (2, " d", 3), (None, "", 3)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_input_shorter_than_min_words_is_unchanged(spark, rows):
    assert (
        collect_tuples(
            remove_repeated_passages(make_corpus(spark, rows)), "doc_id", "text"
        )
        == rows
    )
