"""Convert raw documents to token ids: quality filtering, line and near-duplicate removal, source mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All stages except
the last preserve their input columns. Null text is treated as empty, rows with null or duplicate ids are
processed like any other, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py --data FOLDER --out FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm import jobs
from adloom.llm.bpe import encode_documents
from adloom.llm.line_dedup import drop_repeated_lines
from adloom.llm.mixing import assign_cyclic_weights, mix_sources
from adloom.llm.quality_classifier import filter_by_quality_score
from adloom.llm.simhash import drop_near_duplicates
from adloom.runtime import repartition_if_small
from adloom.session import build_session
from adloom.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and drop low-quality documents. Keep all if either class is missing."""
    return filter_by_quality_score(docs, jobs.train_default_quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of at least three lines or five words, keeping the first, and drop documents this empties."""
    return drop_repeated_lines(docs, min_lines=3, min_words=5).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, cycling source weights through 1, 2 and 3. Copies keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``n_tokens``, with digests of the ids and the decoded text."""
    ranks = jobs.load_default_ranks()
    return encode_documents(docs, ranks).select(
        "doc_id", "ids", *jobs.token_digests(ranks)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("mix_sources", mix),
    ("bpe_encode", encode),
]
STAGE_NAMES = [name for name, _ in STAGES]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    start_at: str = STAGE_NAMES[0],
) -> DataFrame:
    """Run the stages on ``documents``, write each output to a table named after its stage and return the last.

    To resume an interrupted run, set ``start_at`` to a stage name. The previous stage's output is read from ``out_dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    start_index = STAGE_NAMES.index(start_at)
    docs = (
        warehouse.read(STAGE_NAMES[start_index - 1])
        if start_index
        else Warehouse(spark, sf_dir).read("documents")
    )
    for name, stage in STAGES[start_index:]:
        docs = warehouse.replace(name, stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument("--out", required=True, help="folder for each stage's table")
    parser.add_argument(
        "--start-at",
        choices=STAGE_NAMES,
        default=STAGE_NAMES[0],
        help="first stage to run",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data, args.out, args.start_at)
    for name in STAGE_NAMES[STAGE_NAMES.index(args.start_at) :]:
        print(f"{name}: {Warehouse(spark, args.out).read(name).count()} rows")


if __name__ == "__main__":
    main()
