import random

import pytest

from adloom.llm import jobs
from adloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines, winnow
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    find_repeated_ngram_starts,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_words: int = 5
) -> list[tuple]:
    doc_lines = [text.split("\n") for text in texts]
    nonblank_indices = [
        [i for i, line in enumerate(lines) if line.strip()] for lines in doc_lines
    ]
    nonblank_lines = [
        [line.strip() for line in lines if line.strip()] for lines in doc_lines
    ]
    rows, removed_by_doc = [], [set() for _ in texts]
    for length in range(1, min_lines + 1):
        for indices, lines, removed, starts in zip(
            nonblank_indices,
            nonblank_lines,
            removed_by_doc,
            find_repeated_ngram_starts(nonblank_lines, length),
        ):
            for start in starts:
                if (
                    length >= min_lines
                    or len(split_words(" ".join(lines[start : start + length])))
                    >= min_words
                ):
                    removed.update(
                        range(indices[start], indices[start + length - 1] + 1)
                    )
    for doc_id, removed in enumerate(removed_by_doc):
        rows.append(
            (
                doc_id,
                "\n".join(
                    line for n, line in enumerate(doc_lines[doc_id]) if n not in removed
                ),
                len(removed),
            )
        )
    return rows


@pytest.mark.parametrize("min_lines", [1, 4])
def test_removes_all_repeated_runs_of_high_frequency_lines(
    spark, many_partitions, min_lines
):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(
            rng.choices(["a", "b", " b\r", "c", "d", "", "  "], k=rng.randint(0, 30))
        )
        for _ in range(60)
    ]
    result = remove_repeated_lines(make_corpus(spark, enumerate(texts)), min_lines)
    assert_same_rows(
        collect_tuples(result, "doc_id", "text", "removed_lines"),
        brute_force_line_dedup(texts, min_lines),
    )


def test_removes_short_repeated_runs_that_meet_min_words(spark):
    notice = "sign up for our letter"
    pair = "read more here\nshare this"
    texts = [
        f"{notice}\nYes.",
        notice,
        f"a\n{notice}\nYes.\nb",
        pair,
        f"c\n{pair}",
        "Yes.\nread more here",
    ]
    expected = [
        (0, texts[0], 0),
        (1, "", 1),
        (2, "a\nb", 2),
        (3, pair, 0),
        (4, "c", 2),
        (5, texts[5], 0),
    ]
    docs = make_corpus(spark, enumerate(texts))
    assert_same_rows(
        collect_tuples(remove_repeated_lines(docs), "doc_id", "text", "removed_lines"),
        expected,
    )
    assert_same_rows(
        collect_tuples(drop_repeated_lines(docs), "doc_id", "text"),
        [row[:2] for row in expected if row[1]],
    )


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 5), (5, 9)])
def test_runs_of_long_and_short_lines_match_brute_force(
    spark, many_partitions, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        *(" \t".join(letter * count) for letter in "ab" for count in (1, 2, 3, 4, 6)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    result = remove_repeated_lines(
        make_corpus(spark, enumerate(texts)), min_lines, min_words
    )
    assert_same_rows(
        collect_tuples(result, "doc_id", "text", "removed_lines"),
        brute_force_line_dedup(texts, min_lines, min_words),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "x\na\n\nb\nc\ny"),
        (None, "a\nb\nc"),
        (3, None),
        (4, ""),
        (5, "a\nb"),
    ]
    docs = make_corpus(
        spark, [*rows, (6, long_text), (7, f"own\n{long_text}")]
    ).selectExpr("*", "'old' AS Removed_Lines")
    result = remove_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "removed_lines"]
    unchanged = [
        (1, "a\nb\nc", 0),
        (1, "a\nb\nc", 0),
        (3, None, 0),
        (4, "", 0),
        (5, "a\nb", 0),
        (6, long_text, 0),
    ]
    deduplicated = [(2, "x\ny", 4), (None, "", 3), (7, "own", 20_000)]
    assert_same_rows(
        collect_tuples(result, "doc_id", "text", "removed_lines"),
        unchanged + deduplicated,
    )


def test_drops_only_rows_emptied_by_dedup(spark):
    docs = make_corpus(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, None), (4, "a\nb\nc\nd")]
    )
    assert_same_rows(
        collect_tuples(drop_repeated_lines(docs), "doc_id", "text"),
        [(1, "a\nb\nc"), (3, None), (4, "d")],
    )


def test_winnowing_selects_about_two_lines_per_window(spark):
    docs = make_corpus(spark, [(1, "\n".join(map(str, range(2000))))])
    assert 2000 / 9 <= winnow(docs, 9).count() < 460


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(jobs.dedup_lines(spark, small_dir), "dedup_lines", small_dir)
