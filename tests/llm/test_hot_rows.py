"""Data skew tests: a row or id that dominates a table must not produce an equally large group."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.llm.line_dedup import remove_repeated_lines
from adloom.llm.quality_classifier import score_quality, train_quality_model
from adloom.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import make_corpus, generate_random_text
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.mark.parametrize(
    "remove_repeats", [remove_repeated_lines, remove_repeated_passages]
)
def test_dedup_removes_same_span_from_every_copy_of_hot_row(
    spark, many_partitions, remove_repeats
):
    rng = random.Random(0)
    footer = "\n".join(generate_random_text(rng, 20) for _ in range(3))
    docs = make_corpus(spark, [(1, footer), *[(2, f"{footer}\nown words")] * 25_000])
    row_counts = remove_repeats(docs).groupBy("doc_id", "text").agg(F.count("*"))
    assert_same_rows(
        collect_tuples(row_counts), [(1, footer, 1), (2, "own words", 25_000)]
    )


def test_hot_doc_id_does_not_exclude_other_ids_from_training_sample(spark):
    rng = random.Random(1)
    labels = make_df(spark, "doc_id bigint, quality int", [(1, 1), (2, 0)])
    # The uppercase texts with exclamation marks are synthetic low-quality examples.
    low_quality_rows = [
        (2, generate_random_text(rng, 80).upper().replace(" ", "!! "))
        for _ in range(200)
    ]
    docs = make_corpus(
        spark,
        [*((1, generate_random_text(rng, 80)) for _ in range(200)), *low_quality_rows],
    )
    model = train_quality_model(docs, labels, max_examples=2)
    assert set(collect_tuples(score_quality(docs, model), "doc_id", "predicted")) == {
        (1, 1),
        (2, 0),
    }
    assert np.array_equal(
        train_quality_model(docs.repartition(5), labels, max_examples=2).weights,
        model.weights,
    )
