from __future__ import annotations

import math

import numpy as np
import pytest

from candleodds.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest,
    assign_posting_lists,
)
from candleodds.llm.neighbours import IndexSettings, VectorIndex, recall
from tests.llm.corpora import to_multiset


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "1 AS vector", "2 AS lists", "3 AS score")


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(20, 12))[rng.integers(20, size=count)] * 2 + rng.normal(
        size=(count, 12)
    )


def test_recall_against_brute_force_with_many_duplicate_vectors(spark):
    vectors = make_clustered_vectors(3_000)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(embeddings_df, IndexSettings(tile_rows=100))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")

    ground_truth = []
    for query_id in range(0, len(vectors), 20):
        sorted_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        ground_truth += [
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(
                sorted_ids[sorted_ids != query_id][:10].tolist(), 1
            )
        ]
    exact_df = index.search_exactly(queries_df, 10)
    assert to_multiset(exact_df.drop("score")) == to_multiset(ground_truth)

    ratio = index.ratio_for(10)
    approx_df = index.search(queries_df, 10, ratio)
    assert recall(approx_df, exact_df) >= 0.93
    for row in approx_df.collect():
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )
    assert (
        np.mean(
            [
                len(index.graph.select(query, ratio, index.sizes, 11))
                for query in vectors[::20]
            ]
        )
        < 5
    )


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (3, [2.0, 0.0]),
        (4, [5.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 10)]
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"), k=10, ratio=1.0
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 5.0)]
    )


def test_posting_lists_are_balanced_on_skewed_data():
    rng = np.random.default_rng(1)
    sample = np.concatenate(
        [rng.normal(size=(3_000, 4)) * 0.01, rng.normal(size=(1_000, 4)) + 9]
    )
    list_sizes = np.bincount(
        find_nearest(sample, fit_balanced_centroids(sample, 40), 1)[0][:, 0]
    )
    assert list_sizes.max() < 2 * list_sizes.mean()


def test_centroid_graph_finds_posting_lists_within_distance_ratio():
    centroids = fit_balanced_centroids(make_clustered_vectors(8_000), 1_000)
    graph = CentroidGraph.build(centroids)
    n_found = 0
    n_expected = 0
    for query in make_clustered_vectors(8_000)[:100]:
        distances = np.linalg.norm(centroids - query, axis=1)
        expected_list_ids = np.flatnonzero(distances <= 1.2 * distances.min())
        n_found += np.isin(
            expected_list_ids, graph.select(query, 1.2, np.ones(1_000), 1)
        ).sum()
        n_expected += len(expected_list_ids)
    assert n_found >= 0.97 * n_expected


def test_boundary_vector_is_replicated_once_per_direction():
    centroids = np.array([[-1.0, 0], [1.05, 0], [1.08, 0.1], [0, 5]])
    list_ids, is_assigned = assign_posting_lists(
        np.array([[0.0, 0], [-0.9, 0]]), centroids, most=4, ratio=1.15
    )
    assert [row[mask].tolist() for row, mask in zip(list_ids, is_assigned)] == [
        [0, 1],
        [0],
    ]


def test_search_computes_fewer_distances_than_full_scan_on_unclustered_data(spark):
    embeddings_df = embeddings(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(2_000, 64)).tolist())),
    )
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    ratio = index.ratio_for(10)
    assert (
        recall(
            index.search(queries_df, 10, ratio), index.search_exactly(queries_df, 10)
        )
        >= 0.95
    )
    assert (
        0 < index.distances_per_query(queries_df, 10, ratio) < 2_000 - len(index.sizes)
    )
