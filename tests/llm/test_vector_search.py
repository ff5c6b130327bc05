"""Test projection-based vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cytoweave.llm import queries, vector_search
from cytoweave.llm.kd_trees import KdTree
from cytoweave.llm.vector_search import (
    SearchSettings,
    chi_square_quantile,
    find_nearest_vectors,
)

SCHEMA = "vec_id bigint, embedding array<float>"


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(np.asarray(vectors, np.float32).tolist())), SCHEMA
    )


def brute_force_top_k(rows, query_rows, k):
    def filter_valid_rows(input_rows):
        non_empty_rows = (
            (vec_id, vector)
            for vec_id, vector in input_rows
            if vec_id is not None and vector
        )
        return [
            row
            for row in non_empty_rows
            if all(x is not None and math.isfinite(x) for x in row[1]) and any(row[1])
        ]

    def dot_product(left, right):
        return float(
            np.cumsum(
                [
                    float(np.float32(x)) * float(np.float32(y))
                    for x, y in zip(left, right)
                ]
            )[-1]
        )

    expected = []
    for query_id, query in filter_valid_rows(query_rows):
        ranked = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in filter_valid_rows(rows)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def recall(neighbors, vectors, k):
    neighbors = neighbors.toPandas()
    vectors = np.asarray(vectors, np.float32).astype(float)
    query_ids, query_indices = np.unique(neighbors["query_id"], return_inverse=True)
    scores = vectors[query_ids] @ vectors.T
    np.testing.assert_allclose(
        neighbors["score"],
        scores[query_indices, neighbors["vec_id"]],
        rtol=1e-12,
        atol=1e-12,
    )
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    assert (
        len(neighbors) == k * len(query_ids)
        and not neighbors.duplicated(["query_id", "vec_id"]).any()
    )
    return np.mean(neighbors["score"] >= np.sort(scores)[query_indices, -k] - 1e-12)


@pytest.mark.parametrize(
    ("probability", "freedom", "value"),
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, freedom, value):
    assert chi_square_quantile(probability, freedom) == pytest.approx(value, abs=1e-3)


def test_kd_tree_fit_on_sample_finds_leaves_of_all_points_within_radius():
    sample, points, query_points = np.split(
        np.random.default_rng(0).normal(size=(1250, 3)), [200, 1200]
    )
    tree = KdTree.fit(sample, 30)
    query_leaf_pairs = set(
        zip(*tree.leaves_within(query_points, np.full(len(query_points), 0.3)))
    )
    query_indices, neighbor_indices = np.nonzero(
        np.square(query_points[:, None] - points).sum(axis=2) <= 0.3
    )
    assert (
        set(zip(query_indices, tree.leaf_of(points)[neighbor_indices]))
        <= query_leaf_pairs
        and len(query_leaf_pairs) < 32 * len(query_points) / 3
    )


def test_report_meets_recall_target(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    neighbors_df = queries.nearest_embeddings(spark, large_dir)
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbors_df.count() == 20 * math.ceil(len(embeddings) / 20)
    assert recall(neighbors_df, embeddings["embedding"].to_pylist(), 20) >= 0.95


def test_recall_across_many_tiles_with_varying_norms(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 32)) * rng.lognormal(sigma=0.5, size=(4000, 1))
    embeddings_df = make_embeddings_df(spark, vectors)
    settings = SearchSettings(tile_rows=100, leaf_rows=16, max_sample=640)
    neighbors_df = find_nearest_vectors(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 10, settings
    )
    assert recall(neighbors_df, vectors, 10) >= 0.95
    repartitioned_neighbors_df = find_nearest_vectors(
        embeddings_df.repartition(5),
        embeddings_df.filter("vec_id % 10 = 0").repartition(3),
        10,
        settings,
    )
    assert sorted(neighbors_df.collect()) == sorted(
        repartitioned_neighbors_df.collect()
    )


def test_early_termination_prunes_most_candidates_for_clustered_vectors(
    spark, monkeypatch
):
    n_candidate_pairs = spark.sparkContext.accumulator(0)
    original_search_tile = vector_search._search_tile

    def count_and_search_tile(query_batch, tile, **kwargs):
        n_candidate_pairs.add(len(query_batch.probe) * len(tile.vec_id))
        return original_search_tile(query_batch, tile, **kwargs)

    monkeypatch.setattr(vector_search, "_search_tile", count_and_search_tile)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(150, 48)), 40, axis=0) + 0.05 * rng.normal(
        size=(6000, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbors_df = find_nearest_vectors(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        10,
        SearchSettings(tile_rows=100, leaf_rows=16),
    )
    assert recall(neighbors_df, vectors, 10) >= 0.95
    assert 0 < n_candidate_pairs.value < 0.25 * 300 * 6000


def test_search_is_exact_at_full_confidence_with_edge_cases_ties_and_duplicates(spark):
    vectors = np.random.default_rng(3).integers(-2, 3, size=(300, 5)).astype(float)
    vectors[::3] = vectors[1]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [math.nan] * 5,
        [math.inf, 1.0],
        [3.0],
        [1.0] * 7,
        [1e30] * 5,
        [1e-30] * 5,
    ]
    rows = list(enumerate(vectors.tolist() + edge_case_vectors))
    rows += [(None, [1.0] * 5), (2, vectors[2].tolist()), (-(2**62), [2.0] * 5)]
    query_rows = rows[:12] + rows[295:] + [(999, [0.0] * 8 + [1.0])]
    conflicting_columns = [
        f"1 AS {name}" for name in ("vec", "tile", "probe", "score", "rank", "place")
    ]
    embeddings_df, queries_df = (
        spark.createDataFrame(input_rows, SCHEMA).selectExpr("*", *conflicting_columns)
        for input_rows in (rows, query_rows)
    )
    neighbors_df = find_nearest_vectors(
        embeddings_df,
        queries_df,
        7,
        SearchSettings(confidence=1, tile_rows=20, leaf_rows=4),
    )
    assert sorted(neighbors_df.collect()) == brute_force_top_k(rows, query_rows, 7)


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    rows = [(vec_id, [1.0 - vec_id, 0.5]) for vec_id in range(n_rows)]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(
        find_nearest_vectors(embeddings_df, embeddings_df, 20).collect()
    ) == brute_force_top_k(rows, rows, 20)
