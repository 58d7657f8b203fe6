"""Test ball-tree search against brute-force search."""

import math

import numpy as np
import pytest

from clickloom.llm.queries import nearest_embeddings
from clickloom.llm.vector_search import BallTree, VectorIndex, quantize
from tests.llm.corpus import assert_matches_sql, with_extra_columns
from tests.support import collect_tuples


def search(spark, vectors, queries, k, shard_rows=1000):
    vectors_df = with_extra_columns(
        spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    )
    queries_df = with_extra_columns(
        spark.createDataFrame(queries, "query_id long, vector array<long>")
    )
    return collect_tuples(
        VectorIndex.build(vectors_df, shard_rows, leaf_rows=4).search(
            queries_df, k, block_rows=16
        )
    )


def brute_force_top_k(vectors, queries, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits, key=repr)


@pytest.mark.parametrize(
    "spread", [2, 400_000_000], ids=["many ties", "beyond floating point"]
)
def test_multi_shard_search_matches_brute_force(spark, spread):
    points = np.random.default_rng(1).integers(-spread, spread, (400, 6))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist(), -200))
    assert search(spark, vectors, vectors[::10], 5, shard_rows=30) == brute_force_top_k(
        vectors, vectors[::10], 5
    )


def test_search_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_vectors = [
        (1, [3, 1]),
        (2, [-3]),
        (3, []),
        (4, [0, 0, 0]),
        (2**63 - 1, [1, 1, 5]),
    ]
    all_vectors = [
        *valid_vectors,
        (1, [3, 1]),
        (1, [2, 9]),
        (5, None),
        (6, [1, None]),
        (None, [7, 7]),
    ]
    assert search(spark, all_vectors, all_vectors, 9) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )
    assert (
        search(spark, [], valid_vectors, 3) == search(spark, valid_vectors, [], 3) == []
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors = [(1, [2**62]), (2, [-(2**62)]), (3, [1])]
    assert search(spark, vectors, [(0, [4])], 3) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 4),
        (0, 3, 2, -(2**63)),
    ]


def test_bounds_and_score_thresholds_prune_clustered_points():
    rng = np.random.default_rng(2)
    points = rng.integers(-1000, 1000, (32, 8)).repeat(128, axis=0) + rng.integers(
        -20, 20, (4096, 8)
    )
    tree = BallTree.of(np.arange(4096), points, 16)
    query_ids = np.array([-1])
    queries = points[:1]
    hits, baseline_cost = tree.search(query_ids, queries, np.array([-(2**63)]), 5)
    thresholded_hits, thresholded_cost = tree.search(
        query_ids, queries, hits["score"].to_numpy()[:1] * 2, 5
    )
    assert hits["score"].to_pylist() == sorted(points @ points[0], reverse=True)[:5]
    assert not thresholded_hits.num_rows and thresholded_cost < baseline_cost < 4096 / 4


def test_only_finite_vectors_are_quantized(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    actual = (
        spark.createDataFrame(rows, "x array<float>")
        .select(quantize("x", 256))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[128, -1], None, None, None, None]


def test_nearest_embeddings(spark, large_dir):
    assert_matches_sql(spark, nearest_embeddings, large_dir)
