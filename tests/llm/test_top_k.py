"""Tests for Voronoi-partitioned top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest

from riskloom.llm import jobs, jobs_sql
from riskloom.llm.top_k import (
    quantise_vector,
    route_to_tiles,
    compute_tile_side,
    top_k_by_inner_product,
)
from tests.support import NAN, assert_matches_sql, make_df, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, rows, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    centroids = 200 * np.vstack([np.eye(6), -np.eye(6)])
    return list(
        enumerate(
            (centroids[rng.integers(0, 12, 900)] + rng.integers(-6, 7, (900, 6)))
            .astype(int)
            .tolist()
        )
    )


def test_clustered_search_is_exact_and_prunes_most_candidates(spark, clustered):
    vectors_df = make_df(spark, VECTOR_SCHEMA, clustered)
    queries_df = make_df(spark, VECTOR_SCHEMA, clustered[::3])
    result_df = top_k_by_inner_product(
        queries_df, vectors_df, 5, tile_queries=12, tile_rows=50
    )
    assert collect_sorted(result_df) == brute_force_top_k(clustered[::3], clustered, 5)
    _, candidates_df = route_to_tiles(
        queries_df.toDF("id", "vector"), vectors_df.toDF("id", "vector"), 5, 12, 50
    )
    routed_pairs = set(collect_sorted(candidates_df, "group", "id"))
    assert len(routed_pairs) < 0.35 * len({group for group, _ in routed_pairs}) * len(
        clustered
    )


def test_handles_ties_duplicates_and_mismatched_dimensions(spark):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (200, 3)).tolist() + [[2, 2, 2]] * 100
    )
    vectors += [
        [],
        [0, 0, 0],
        [5],
        [1, 1, 1, 9],
        [2**30 + 1, 2**30, 1],
        [2**30 + 1, 2**30, 2],
    ]
    rows = list(enumerate(vectors))
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows + rows[-3:]).selectExpr(
        "*", "'x' AS score", "1 AS cell"
    )
    result_df = top_k_by_inner_product(
        vectors_df, vectors_df, 4, tile_queries=100, tile_rows=70
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, rows + rows[-3:], 4)


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [NAN, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(5, [float("-inf"), 0.0]), (6, [3e38, 0.0]), (7, [1e9, 0.0])]
    vectors_df = make_df(spark, "vec_id bigint, raw array<float>", rows).withColumn(
        "vector", quantise_vector("raw", 64)
    )
    assert collect_sorted(top_k_by_inner_product(vectors_df, vectors_df, 20)) == [
        (0, 1, 1, 31 * 64),
        (1, 1, 0, 31 * 64),
    ]


@pytest.mark.parametrize(("n_queries", "n_rows"), [(0, 3), (3, 0)])
def test_returns_no_rows_when_either_input_is_empty(
    spark, clustered, n_queries, n_rows
):
    queries_df, vectors_df = (
        make_df(spark, VECTOR_SCHEMA, clustered[:count])
        for count in (n_queries, n_rows)
    )
    assert top_k_by_inner_product(queries_df, vectors_df, 2).count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, data_dir), jobs_sql.NEAREST_EMBEDDINGS, data_dir
    )


def test_tile_size_scales_with_workload_up_to_memory_limit():
    assert compute_tile_side(0, 64, 200) == 1024
    assert compute_tile_side(10**10, 64, 100) == 10_000
    assert (
        compute_tile_side(10**16, 2, 1000)
        == compute_tile_side(10**16, 64, 1000)
        == 65_536
    )
    assert compute_tile_side(10**16, 8192, 1000) == 512
