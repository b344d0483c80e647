"""Corpus processing jobs over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm import bpe, mixing, quality_classifier, token_files
from adloom.llm.line_dedup import remove_repeated_lines
from adloom.llm.quality_rules import apply_quality_rules
from adloom.llm.simhash import near_duplicate_groups
from adloom.llm.suffix_dedup import remove_repeated_passages
from adloom.llm.vector_search import to_fixed_point, top_inner_products
from adloom.runtime import repartition_if_small
from adloom.sources.warehouse import Warehouse

SOURCE_WEIGHT_CYCLE = (1.0, 2.0, 3.0)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def dedup_lines(
    spark: SparkSession, data_dir: str, min_lines: int = 3, min_words: int = 5
) -> DataFrame:
    """Remove duplicate line sequences and return each document's remaining text."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_lines, min_words
    )


def dedup_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that duplicate earlier text and return each document's remaining text."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    embeddings = Warehouse(spark, data_dir).read("embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels, score all documents and flag the holdout set."""
    docs = _read_documents(spark, data_dir)
    scored = quality_classifier.score_quality(
        docs, train_default_quality_model(docs, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token id files, then read them back to return each document's offset and checksum."""
    output_root = Warehouse(spark, out_dir).root
    docs = Warehouse(spark, data_dir).read("documents")
    token_files.write_token_files(
        docs, output_root, _vocabulary_path(tokenizer_dir, TOKENIZER_FILE), end_id=0
    )
    exported = token_files.read_token_files(spark, output_root)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count, with source weights 1, 2 and 3 assigned round-robin."""
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and apply quality rules whose thresholds are calibrated per language on the labels."""
    evaluated = apply_quality_rules(
        _read_documents(spark, data_dir), Warehouse(spark, data_dir).read("labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and return digests of the token ids and decoded bytes."""
    ranks = load_default_ranks(tokenizer_dir)
    return bpe.encode_documents(_read_documents(spark, data_dir), ranks).select(
        "doc_id", *token_digests(ranks)
    )


def token_digests(ranks: Mapping[bytes, int]) -> tuple[Column, ...]:
    """Return columns for the token count and SHA-256 digests of the space-separated ``ids`` and decoded bytes."""
    # The JSON writer serializes integers without allocating a string per element.
    ids_json = F.to_json("ids").cast("binary")
    ids_text = F.replace(
        F.substring(ids_json, 2, F.length(ids_json) - 2).cast("string"),
        F.lit(","),
        F.lit(" "),
    )
    return (
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def train_default_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    labels = Warehouse(docs.sparkSession, data_dir).read("labels")
    return quality_classifier.train_quality_model(docs, labels.filter(~_is_held_out()))


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the BPE ranks from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.read_ranks(_vocabulary_path(tokenizer_dir, RANK_FILE))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(Warehouse(spark, data_dir).read("documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
