"""Tests for nearest-neighbour search and neighbour graphs against brute-force references."""

import numpy as np
import pytest

from cytoweave.operators import graphs, neighbors
from cytoweave.operators.neighbors import PointIndex, TilingConfig, build_neighbor_lists
from cytoweave.queries import neighborhoods
from cytoweave.runtime import materialize
from tests import dense
from tests.compare import assert_same_rows
from tests.inputs import make_gaussian_clusters, make_points_df

# Small enough that a few hundred points need two levels of buckets and several tiles.
FINE_TILING = TilingConfig(bucket_points=30, fanout=5, tile_points=64, tile_queries=50)


def with_duplicate_points(points: np.ndarray) -> np.ndarray:
    """Overwrite every third point with the same vector, in place."""
    points[::3] = points[1]
    return points


def test_bucketed_search_is_exact_with_ties_duplicates_and_tiny_units(spark):
    rng = np.random.default_rng(0)
    points_by_unit = {
        0: with_duplicate_points(make_gaussian_clusters(600, 4, 3)[0]),
        1: rng.integers(6, size=(400, 3)).astype(float),
        2: rng.normal(size=(5, 3)),
        3: np.zeros((1, 3)),
    }
    actual = (
        build_neighbor_lists(
            make_points_df(spark, points_by_unit), 12, tiling=FINE_TILING
        )
        .toPandas()
        .sort_values("cell_id")
    )
    for unit, points in points_by_unit.items():
        unit_rows = actual[actual["unit"] == unit]
        expected_ids = np.column_stack(
            [np.arange(len(points)), dense.nearest_neighbor_indices(points, 11)]
        )
        np.testing.assert_array_equal(
            np.vstack(unit_rows["neighbors"]), expected_ids + unit * 100_000
        )
        expected_distances = np.take_along_axis(
            dense.distances(points, points), expected_ids, axis=1
        )
        np.testing.assert_allclose(
            np.vstack(unit_rows["distances"]), expected_distances
        )


def test_external_queries_are_exact_when_k_exceeds_bucket_size(spark):
    points = make_gaussian_clusters(500, 3, 4)[0]
    queries = 8 * np.random.default_rng(1).normal(size=(120, 4))
    index = PointIndex(make_points_df(spark, {0: points}), FINE_TILING)
    actual = (
        index.search(70, make_points_df(spark, {0: queries, 7: queries[:3]}))
        .toPandas()
        .sort_values("cell_id")
    )
    np.testing.assert_array_equal(
        np.vstack(actual["neighbors"]),
        np.argsort(dense.distances(queries, points))[:, :70],
    )


def test_search_is_exact_around_tile_limit_and_bucketing_is_independent_of_larger_units(
    spark,
):
    rng = np.random.default_rng(5)
    points_by_unit = {
        unit: rng.normal(size=(size, 30))
        for unit, size in enumerate([64, 65, 140, 900])
    }
    index = PointIndex(make_points_df(spark, points_by_unit), FINE_TILING)
    actual = index.search(12).toPandas().sort_values("cell_id")
    for unit, points in points_by_unit.items():
        neighbor_ids = (
            np.vstack(actual.loc[actual["unit"] == unit, "neighbors"]) - unit * 100_000
        )
        np.testing.assert_array_equal(
            neighbor_ids[:, 1:], dense.nearest_neighbor_indices(points, 11)
        )

    def collect_bucket_labels(bucketed_df) -> list[int]:
        return list(
            bucketed_df.toPandas().sort_values("cell_id")["bucket"].factorize()[0]
        )

    single_unit_index = PointIndex(
        make_points_df(spark, {7: points_by_unit[2]}), FINE_TILING
    )
    assert collect_bucket_labels(single_unit_index.located) == collect_bucket_labels(
        index.located.filter("unit = 2")
    )


def test_approximate_atlas_knn_graph_meets_recall_threshold(spark, data_dir):
    ids, vectors = dense.load_latent_vectors(data_dir)
    edges = neighborhoods.knn_graph_approx(spark, data_dir).toPandas()
    distances = dense.pivot_wide(edges, "cell_id", "rank", "distance").to_numpy()
    assert list(edges.query("rank == 1").sort_values("cell_id")["neighbor_id"]) == list(
        ids
    )
    assert (
        distances[:, 1:] <= np.sort(dense.distances(vectors, vectors))[:, 19:20] + 1e-12
    ).mean() >= 0.9


def test_snn_edges_are_exact_when_hub_cells_are_split(spark, monkeypatch):
    monkeypatch.setattr(graphs, "CHOOSERS_PER_ROW", 16)
    points = with_duplicate_points(make_gaussian_clusters(240, 3, 5)[0])
    edges = graphs.shared_neighbor_edges(
        materialize(build_neighbor_lists(make_points_df(spark, {0: points}), 20))
    ).toPandas()
    adjacency = np.zeros((240, 240))
    np.add.at(adjacency, (edges["src"], edges["dst"]), edges["weight"])
    np.testing.assert_allclose(adjacency, np.triu(dense.shared_neighbor_graph(points)))


def test_snn_graph_computes_overlaps_for_bounded_number_of_duplicates(
    spark, monkeypatch
):
    points = make_gaussian_clusters(500, 3, 5)[0]
    count_overlaps = graphs.shared_neighbor_edges
    input_counts = []
    points[100:] = points[0]
    neighbors_df = materialize(
        build_neighbor_lists(make_points_df(spark, {0: points, 1: points[:7]}), 20)
    )
    monkeypatch.setattr(
        graphs,
        "shared_neighbor_edges",
        lambda df: input_counts.append(df.count()) or count_overlaps(df),
    )
    assert_same_rows(graphs.build_snn_graph(neighbors_df), count_overlaps(neighbors_df))
    assert sum(input_counts) <= 107 + 20 + graphs.DUPLICATE_SHARDS


def test_collapsed_snn_graph_expands_to_full_graph(spark):
    points = with_duplicate_points(make_gaussian_clusters(450, 3, 5)[0])
    graph = graphs.build_collapsed_snn_graph(
        build_neighbor_lists(make_points_df(spark, {0: points}), 20)
    )
    edges = graph.unfolded().toPandas()
    adjacency = np.zeros((450, 450))
    np.add.at(adjacency, (edges["src"], edges["dst"]), edges["weight"])
    np.testing.assert_allclose(adjacency, np.triu(dense.shared_neighbor_graph(points)))
    assert graph.edges.count() < len(edges) - 5000


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_fuzzy_graph_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ids, vectors = dense.load_latent_vectors(folder, nonzero=True)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    strengths = np.zeros((len(ids), len(ids)))
    is_neighbor = np.zeros((len(ids), len(ids)), bool)
    for cell, neighbor_indices in enumerate(
        dense.nearest_neighbor_indices(normalized, 29)
    ):
        distances = 1 - (normalized[neighbor_indices] * normalized[cell]).sum(axis=1)
        shifted_distances = np.maximum(
            distances - min(distances[distances > 1e-9], default=0), 0
        )
        low = 0.0
        high = 10.0
        for _ in range(60):
            sigma = (low + high) / 2
            low, high = (
                (low, sigma)
                if np.exp(-shifted_distances / sigma).sum() > np.log2(30)
                else (sigma, high)
            )
        strengths[cell, neighbor_indices], is_neighbor[cell, neighbor_indices] = (
            np.exp(-shifted_distances / sigma),
            True,
        )

    edges = (
        neighborhoods.fuzzy_neighbor_graph(spark, folder)
        .toPandas()
        .sort_values(["src", "dst"])
    )
    src, dst = np.nonzero(np.triu(is_neighbor | is_neighbor.T))
    np.testing.assert_array_equal(edges[["src", "dst"]].T, [ids[src], ids[dst]])
    np.testing.assert_allclose(
        edges["weight"],
        (strengths + strengths.T - strengths * strengths.T)[src, dst],
        atol=1e-9,
    )


def test_fuzzy_edge_weights_are_one_with_too_few_cells(spark):
    neighbors_df = build_neighbor_lists(
        make_points_df(spark, {0: np.eye(4), 1: np.eye(4)[:1]}), 30
    )
    assert [
        row.weight for row in graphs.build_fuzzy_edges(neighbors_df, 30).collect()
    ] == pytest.approx([1.0] * 6)
