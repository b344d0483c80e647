import random
import zlib

import numpy as np

from adloom import Warehouse
from adloom.llm import jobs
from adloom.llm.quality_classifier import (
    fit,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import make_corpus, generate_random_text
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_recall_meets_per_class_thresholds(spark, medium_dir):
    scored = jobs.classify_quality(spark, medium_dir)
    rows = collect_tuples(
        scored.join(
            Warehouse(spark, medium_dir).read("labels").select("doc_id", "quality"),
            "doc_id",
        )
    )
    for doc_id, held_out, score, predicted, _ in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for target_label, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            predicted == target_label
            for _, held_out, _, predicted, label in rows
            if held_out and label == target_label
        ]
        assert np.mean(is_correct) >= min_recall


def test_fit_converges_to_max_margin():
    rows = [np.array(features) for features in ([1], [1, 2], [3], [3, 4], [1, 2, 3])]
    is_positive = np.array([True, True, False, False, True])
    model = fit(rows, is_positive, cost=100, max_epochs=500, tolerance=1e-5)
    assert np.isclose(model.ratios[1], np.log((4 / 10) / (1 / 7)))
    scores = [
        model.weights[row] @ model.ratios[row] / np.linalg.norm(model.ratios[row])
        for row in rows
    ]
    margins = (np.array(scores) + model.bias) * np.where(is_positive, 1, -1)
    assert np.allclose(
        [margins[is_positive].min(), margins[~is_positive].min()], 1, atol=1e-3
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    # The uppercase texts are synthetic low-quality documents.
    texts = [
        (
            generate_random_text(rng, 60)
            if doc_id % 2
            else generate_random_text(rng, 60).upper().replace(" ", "!! ")
        )
        for doc_id in range(60)
    ]
    edge_case_rows = [
        (None, texts[1]),
        (1, texts[1]),
        (70, None),
        (71, ""),
        (72, generate_random_text(rng, 200_000)),
    ]
    docs = make_corpus(spark, [*enumerate(texts), *edge_case_rows]).selectExpr(
        "*", "'old' AS score"
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, n % 2) for n in range(40)),
            (0, 1),
            (None, 0),
            (41, None),
            (70, 0),
            (999, 1),
        ],
    )
    model = train_quality_model(docs, labels, max_examples=30)
    scored = collect_tuples(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored)
    assert (
        len(scored) == 65
        and scores[None] == scores[1]
        and scores[70] == scores[71]
        and scores[72] > 0.5
    )
    assert all((scores[doc_id] >= 0.5) == doc_id % 2 for doc_id in range(60))
    filtered = filter_by_quality_score(docs, model)
    assert filtered.columns == docs.columns and filtered.count() == sum(
        score >= 0.5 for _, score in scored
    )


def test_predicts_positive_when_training_data_lacks_a_class(spark):
    for rows in ([], [(1, "some text")]):
        docs = make_corpus(spark, rows)
        model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, [(1, 0)]))
        assert collect_tuples(score_quality(docs, model), "score", "predicted") == [
            (0.5, 1)
        ] * len(rows)
