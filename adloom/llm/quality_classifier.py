"""Document quality classifier using a linear SVM with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by the log ratio of its counts in good and bad documents (Wang and
Manning, ACL 2012). The hinge loss is minimised by dual coordinate descent (Hsieh et al., ICML 2008).
Features are unigrams and bigrams of words and word shapes, hashed into a fixed-size feature space.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.batches import hash_words
from adloom.llm.documents import resolve_labels
from adloom.llm.expressions import text_or_empty

FEATURE_BITS = 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A word shape preserves length and punctuation, and maps every other byte to its character class.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
# Sigmoid slope at which a document on the SVM margin scores about 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: per-feature log-count ratios and weights, and a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    max_features: int = 20_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on the documents that ``labels`` marks as good (1) or bad (0), joined on ``doc_id``.

    To bound memory usage, training uses a deterministic random sample of at most ``max_examples``
    documents and ``max_features`` n-gram indicators in total (four bytes each).
    Rows that share an id are deterministically deduplicated to a single example.
    If the sample does not contain both classes, the model scores every text 0.5.
    """
    sample_order = F.xxhash64("doc_id")
    matched_labels = resolve_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(sample_order, "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    featurized = texts.select(
        "doc_id", "is_good", _binary_features(F.col("text")).alias("features")
    )
    examples = featurized.groupBy("doc_id", "is_good").agg(
        F.max("features").alias("features")
    )
    cumulative_window = Window.orderBy(sample_order, "doc_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    within_budget = F.sum(F.size("features")).over(cumulative_window) <= max_features
    # The window moves the sample to a single partition, so training runs there and only the model is collected.
    sample = (
        examples.withColumn("fits", within_budget)
        .filter("fits")
        .select("is_good", "features")
    )
    model_params = sample.mapInArrow(
        partial(_fit_sample, cost), "ratios binary, weights binary, bias double"
    )
    for ratios, weights, bias in model_params.collect():
        return QualityModel(
            np.frombuffer(ratios, np.float32), np.frombuffer(weights, np.float32), bias
        )
    return fit([], np.zeros(0, bool), cost)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the text. Null or blank text has no features, so the bias determines its score.
    """
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
    return docs.filter(_score(docs, model) >= min_score)


def extract_ngram_features(text: bytes) -> np.ndarray:
    """Return a text's sorted, distinct feature indices. An immediately repeated word gets a different shape hash."""
    words = hash_words(text)
    shapes = ~hash_words(text.translate(_WORD_SHAPE_TABLE))
    shapes[1:] += words[1:] == words[:-1]
    ngrams = [
        hashes
        for tokens in (words, shapes)
        for hashes in (tokens, tokens[:-1] * np.uint64(_HASH_MULTIPLIER) + tokens[1:])
    ]
    features = np.sort(
        (
            np.concatenate(ngrams) * np.uint64(_HASH_MULTIPLIER)
            >> np.uint64(64 - FEATURE_BITS)
        ).astype(np.int32)
    )
    return features[np.diff(features, prepend=-1) != 0]


def fit(
    rows: list[np.ndarray],
    is_good: np.ndarray,
    cost: float,
    max_epochs: int = 50,
    tolerance: float = 0.01,
) -> QualityModel:
    """Fit the model to examples given as arrays of feature indices."""
    n_features = 1 << FEATURE_BITS
    if is_good.all() or not is_good.any():
        return QualityModel(
            np.zeros(n_features, np.float32), np.zeros(n_features, np.float32), 0.0
        )
    counts = np.zeros((2, n_features))
    for row, label in zip(rows, is_good):
        counts[int(label), row] += 1
    neg_probs, pos_probs = (counts + 1) / (counts + counts.any(axis=0)).sum(
        axis=1, keepdims=True
    ).clip(min=1)
    ratios = np.where(counts.any(axis=0), np.log(pos_probs / neg_probs), 0).astype(
        np.float32
    )

    vectors = [_normalize_ratios(row, ratios) for row in rows]
    signs = np.where(is_good, 1.0, -1.0)
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            row, vector, sign = rows[i], vectors[i], signs[i]
            gradient = sign * (weights[row] @ vector + bias) - 1
            # The bias is the weight of a constant feature, which adds 1 to the squared norm.
            step = (
                min(max(duals[i] - gradient / (vector @ vector + 1), 0), cost)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[row] += step * sign * vector
                bias += step * sign
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return QualityModel(ratios, weights, float(bias))


def _fit_sample(
    cost: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, is_good = [], []
    for batch in batches:
        rows += [features.values.to_numpy() for features in batch["features"]]
        is_good += batch["is_good"].to_pylist()
    model = fit(rows, np.array(is_good, bool), cost)
    arrays = {"ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()]}
    yield pa.record_batch(arrays | {"bias": [model.bias]})


def _normalize_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """L2-normalize the features' log-count ratios so that text length does not dominate the score."""
    vector = ratios[features]
    return vector / (np.linalg.norm(vector) or 1)


def _binary_features(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def indicators(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_ngram_features(content.as_py()) for content in texts],
            pa.list_(pa.int32()),
        )

    return indicators(text.cast("binary"))


def _score(docs: DataFrame, model: QualityModel) -> Column:
    # The broadcast holds two floats per feature, regardless of corpus size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        ratios, weights, bias = broadcast_model.value
        rows = (extract_ngram_features(content.as_py()) for content in texts)
        margins = (
            np.fromiter(
                (weights[row] @ _normalize_ratios(row, ratios) for row in rows), float
            )
            + bias
        )
        return pa.array((1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2)

    return quality_score(text_or_empty().cast("binary"))
