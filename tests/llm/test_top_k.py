"""Tests for top-k search against a brute-force ranking of all inner products."""

import random

import pytest

from staffscope.llm import queries, queries_sql
from staffscope.llm.top_k import quantize, top_k_search
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

SPARSE_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(query_rows, candidate_rows, k, exclude_self):
    for query_id, *query in query_rows:
        query_weights = dict(zip(*query))
        scored = [
            (
                -sum(
                    weight * query_weights.get(term, 0)
                    for term, weight in zip(terms, weights)
                ),
                candidate_id,
            )
            for candidate_id, terms, weights in candidate_rows
            if not (exclude_self and candidate_id == query_id)
        ]
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    "dimensions, largest, exclude_self, block_weights",
    [(6, 2, True, 50), (400, 2**29, False, 10_000)],
)
def test_matches_brute_force_on_dense_ties_and_large_sparse_weights(
    spark, dimensions, largest, exclude_self, block_weights
):
    rng, rows = random.Random(0), []
    for vec_id in range(-100, 500):
        terms = rng.sample(range(dimensions), rng.randrange(7))
        rows.append((vec_id, terms, [rng.randint(-largest, largest) for _ in terms]))
    rows += [(vec_id, *rows[3][1:]) for vec_id in range(500, 800)] + rows[:2]
    query_rows = rows[:800:20]
    result_df = top_k_search(
        spark.createDataFrame(query_rows + query_rows[:3], SPARSE_SCHEMA),
        with_conflicting_columns(spark.createDataFrame(rows, SPARSE_SCHEMA)),
        7,
        exclude_self,
        block_weights,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, 7, exclude_self))


def test_returns_k_results_when_duplicate_candidates_exceed_block_size(spark):
    rows = [(vec_id, [0, 1], [vec_id, 5 - vec_id]) for vec_id in range(9)] + [
        (7, [0, 1], [7, -2])
    ] * 200
    rows += rows[:1]
    result_df = top_k_search(
        spark.createDataFrame(rows[:9], SPARSE_SCHEMA),
        spark.createDataFrame(rows, SPARSE_SCHEMA),
        4,
        True,
        50,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:9], rows, 4, True))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [(0, [0.5, -0.001]), (1, [-1.0, 0.999]), (2, []), (3, [0.0, 0.0, 9.0])]
    invalid_rows = [
        (50, None),
        (4, [None, 1.0]),
        (100, [float("nan"), 1.0]),
        (5, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(valid_rows + invalid_rows, EMBEDDING_SCHEMA)
    assert quantize(embeddings_df, "vec_id", "embedding").filter(
        "id = 0"
    ).first().weights == [128, -1]
    result_df = queries.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=embeddings_df)
    )
    assert_same_rows(
        result_df, [(0, 1, 2, 0), (0, 2, 3, 0), (0, 3, 1, -128 * 256 - 255)]
    )


def test_score_is_exact_near_int64_limit_and_raises_on_overflow(spark):
    def get_top_score(*weights):
        vectors_df = spark.createDataFrame(
            [(0, [0, 1], [2**31, 2**31]), (1, [0, 1], list(weights))], SPARSE_SCHEMA
        )
        return top_k_search(vectors_df.filter("id = 0"), vectors_df, 1).first().score

    assert get_top_score(2**31, 2**31 - 1) == 2**63 - 2**31
    with pytest.raises(Exception, match="0 and 1 doesn't fit 64 bits"):
        get_top_score(2**31, 2**31)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [0], [1])], SPARSE_SCHEMA)
    empty_df = spark.createDataFrame([], SPARSE_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df, 5).collect()
        == top_k_search(empty_df, vectors_df, 5).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_corpus_sql(
        result_df, queries_sql.NEAREST_EMBEDDINGS, data_dir, "embeddings"
    )
