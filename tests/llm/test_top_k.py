import random

import pytest
from pyspark.sql.functions import lit

from slabhouse.llm import queries, queries_sql
from slabhouse.llm.top_k import top_k
from tests.llm.support import run_duckdb_query
from tests.support import assert_matches, create_df, collect_sorted_rows, write_rows


def search(spark, query_vectors, corpus_vectors, **options):
    query_vectors = create_df(
        spark, "query_id long, vector array<long>", query_vectors
    ).withColumn("score", lit("clash"))
    corpus_vectors = create_df(
        spark, "vec_id long, vector array<long>", corpus_vectors
    ).withColumn("query_id", lit("clash"))
    return collect_sorted_rows(top_k(query_vectors, corpus_vectors, **options))


def find_top_k_brute_force(query_vectors, corpus_vectors, k):
    rows = []
    for query_id, query in sorted(query_vectors):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_vectors
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(
        corpus_dir, "embeddings", queries_sql.NEAREST_EMBEDDINGS_SQL
    )
    assert_matches(queries.nearest_embeddings(spark, corpus_dir), expected)


def test_excludes_invalid_embeddings(spark, tmp_path):
    invalid_embeddings = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, []),
        *zip((100, 200, 300, 7), invalid_embeddings),
    ]
    write_rows(
        tmp_path / "embeddings.parquet", "vec_id long, embedding array<float>", rows
    )
    assert collect_sorted_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 511 * 1024),
        (0, 2, 2, 0),
    ]


@pytest.mark.parametrize("slices, k, block_rows", [(2, 5, 40), (3, 1, 1000)])
def test_handles_ties_duplicates_and_negative_scores_across_partitions(
    spark, slices, k, block_rows
):
    rng = random.Random(slices)
    vectors = (
        [[rng.randint(0, 3) for _ in range(7)] for _ in range(400)]
        + [[2] * 7] * 200
        + [[0] * 7, [9, 9]]
    )
    corpus_vectors = list(zip(rng.sample(range(-999, 999), len(vectors)), vectors))
    external_queries = [
        (5000 + i, [rng.randint(-3, 1) for _ in range(9)]) for i in range(30)
    ]
    query_vectors = corpus_vectors[5::12] + corpus_vectors[-2:] + external_queries
    assert search(
        spark, query_vectors, corpus_vectors, k=k, slices=slices, block_rows=block_rows
    ) == find_top_k_brute_force(query_vectors, corpus_vectors, k)


def test_finds_best_vector_when_not_ranked_first_in_any_slice(spark):
    corpus_vectors = [(1, [10, 0]), (2, [0, 10]), (3, [9, 2])]
    assert search(spark, [(0, [1, 1])], corpus_vectors, k=1) == [(0, 1, 3, 11)]


def test_handles_scores_beyond_double_precision_duplicates_and_nulls(spark):
    large = 2**30 + 1
    corpus_vectors = [
        (1, [large, 0]),
        (2, [large, 1]),
        (2, [large, 1]),
        (None, [large, 9]),
        (3, None),
        (4, [large, None]),
    ]
    query_vectors = [(0, [large, 1]), (0, [large, 1]), (None, [1, 1]), (9, None)]
    assert search(spark, query_vectors, corpus_vectors) == [
        (0, 1, 2, large**2 + 1),
        (0, 2, 1, large**2),
    ]


def test_handles_empty_input(spark):
    assert search(spark, [(0, [1])], []) == search(spark, [], [(0, [1])]) == []
