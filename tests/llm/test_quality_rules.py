import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from adloom.llm.quality_rules import (
    apply_quality_rules,
    calibrate,
    compute_text_signals,
    max_allowed_rejections,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_text,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a", "b", "c", "#", "d\n", "\n", "e<>"]
    half_repeated = " ".join(map(str, [*range(25), *range(100, 150), *range(25)]))
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated.replace("149 ", ""),
        generate_random_text(rng, 49),
        generate_random_text(rng, 50),
        generate_random_text(rng, 30_000) * 3,
    ]
    texts += [" ".join(rng.choices(tokens, k=rng.randint(1, 90))) for _ in range(60)]
    signals = compute_text_signals(
        make_corpus(spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA),
        "lang",
    )
    assert_same_rows(
        collect_tuples(signals, "doc_id", *COUNT_COLUMNS),
        [(n, *brute_force_quality_counts(text)) for n, text in enumerate(texts)],
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n: int) -> int:
        terms = (math.comb(n, k) * 19 ** (n - k) for k in range(n // 20 + 1))
        return (
            sum(
                Fraction(total, 20**n) <= Fraction(1, 100)
                for total in accumulate(terms)
            )
            - 1
        )

    sample_sizes = [1, 89, 90, 129, 130, 1000, 16_000]
    bounds = make_df(spark, "n bigint", zip(sample_sizes)).select(
        "n", max_allowed_rejections(F.col("n"), 0.05, 0.01)
    )
    assert dict(collect_tuples(bounds)) == {
        n: compute_exact_bound(n) for n in sample_sizes
    }


def test_calibration_guarantee_holds_jointly_across_strata(spark):
    rng = random.Random(1)
    required_steps = [
        (group, rng.randrange(100)) for group in range(40) for _ in range(600)
    ]
    calibrated_steps = dict(
        collect_tuples(
            calibrate(make_df(spark, "group int, steps int", required_steps), 0.1, 0.05)
        )
    )
    assert len(calibrated_steps) == 40 and all(
        89 <= steps < 99 for steps in calibrated_steps.values()
    )


def test_calibrates_thresholds_per_stratum_from_labels(spark):
    rng = random.Random(2)

    def make_text(n_symbols: int) -> str:
        return generate_random_text(rng, 100).replace(" ", "# ", n_symbols)

    positives = (
        [(make_text(0), None)] * 3
        + [(make_text(0), None) for _ in range(100)]
        + [(make_text(30), "code") for _ in range(100)]
    )
    positives += [(make_text(0), "rare")] * 200
    cases = [
        (make_text(20), None),
        (make_text(20), "code"),
        (make_text(60), "code"),
        (make_text(60), "rare"),
    ]
    cases += [(make_text(10), None), (None, "x")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(cases + positives)]
    docs = make_corpus(spark, [*rows, rows[0], (None, make_text(20), None)], SCHEMA)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (1, None), (None, 1), *((row[0], 1) for row in rows[len(cases) :])],
    )
    result = apply_quality_rules(docs, labels).filter("doc_id IS NULL OR doc_id < 6")
    actual = result.select(
        "doc_id",
        "kept",
        F.array_join("failed_rules", ","),
        F.col("loosening").isNotNull(),
    )
    symbol_failures = [
        (doc_id, False, "symbols_per_word", True) for doc_id in (0, 0, 2, None)
    ]
    other_rows = [
        (1, True, "", True),
        (3, True, "", False),
        (4, True, "", True),
        (5, False, "", False),
    ]
    assert_same_rows(collect_tuples(actual), symbol_failures + other_rows)


def test_clean_labeled_documents_tighten_thresholds_with_margin(spark):
    rng = random.Random(3)

    # Synthetic text: random four-letter words with injected symbols.
    def make_text(n_symbols: int) -> str:
        return " ".join(
            "".join(rng.choices("abcdefgh", k=4)) for _ in range(100)
        ).replace(" ", "# ", n_symbols)

    texts = [make_text(9), make_text(5), *(make_text(0) for _ in range(100))]
    docs = make_corpus(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)], SCHEMA
    )
    result = apply_quality_rules(
        docs,
        make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(2, len(texts))]),
    )
    assert collect_tuples(result.filter("NOT kept"), "doc_id", "failed_rules") == [
        (0, ["symbols_per_word"])
    ]


def test_empty_input_returns_empty_result(spark):
    assert apply_quality_rules(
        make_corpus(spark, [], SCHEMA), make_df(spark, LABELS_SCHEMA, [])
    ).isEmpty()
