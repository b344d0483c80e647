import math

import numpy as np
from pyspark.sql import functions as F

from adloom.llm import jobs
from adloom.llm.vector_search import (
    ApproximationFile,
    to_fixed_point,
    top_inner_products,
)
from tests.llm.corpora import make_corpus
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        products = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: max(min(product, 2**63 - 1), -(2**63))
            for vec_id, product in products.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_multi_block_search_with_coarse_cells_and_ties_matches_brute_force(
    spark, many_partitions
):
    matrix = np.random.default_rng(0).integers(-5, 6, (300, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = make_corpus(spark, vectors.items(), SCHEMA)
    result = top_inner_products(df, df, 5, cell_bits=2, block_values=400)
    assert_same_rows(collect_tuples(result), brute_force_knn(vectors, 5))


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        -1: [1, 2],
        2: [3],
        3: [],
        4: [2**62, 2**62],
        5: [2**31 + 1, -(2**31)],
        6: [2**31, 1, 7],
    }
    ignored_rows = [(-1, [1, 2]), (2, [4]), (None, [9, 9]), (7, None), (8, [1, None])]
    df = make_corpus(spark, [*valid_vectors.items(), *ignored_rows], SCHEMA)
    assert_same_rows(
        collect_tuples(top_inner_products(df, df, 9)), brute_force_knn(valid_vectors, 9)
    )
    assert top_inner_products(df, df.limit(0), 3).isEmpty()
    assert top_inner_products(df.limit(0), df, 3).isEmpty()


def test_score_bounds_prune_most_exact_reads():
    matrix = np.random.default_rng(1).normal(0, 32, (5000, 64)).astype(np.int64)
    index = ApproximationFile.build(np.arange(5000), matrix, 6)
    hits = index.search(np.arange(20), matrix[:20], 5, skip_own_id=False)
    assert (
        hits["score"].to_pylist()
        == (-np.sort(-matrix[:20] @ matrix.T)[:, :5]).ravel().tolist()
    )
    assert index.exact_reads < 0.05 * 20 * 5000


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = enumerate([[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None])
    df = make_df(spark, "id int, embedding array<float>", rows).orderBy("id")
    assert collect_tuples(df.select(to_fixed_point(F.col("embedding"), 256))) == [
        ([128, -1],),
        *[(None,)] * 4,
    ]


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, small_dir), "nearest_embeddings", small_dir
    )
