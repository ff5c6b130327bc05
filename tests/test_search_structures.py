"""Tests for leaf and cone pruning, inverted lists and beam search: accuracy against brute force, and search cost."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cytoweave.arrow import Columns
from cytoweave.operators import leaves, neighbors
from cytoweave.operators.inverted_lists import (
    InvertedListsBuilder,
    restore_index,
    compute_search_recall,
)
from cytoweave.operators.neighbors import PointIndex, TilingConfig, nearest_in_tile
from cytoweave.queries import neighborhoods
from cytoweave.sources.store import load_tables, save_tables
from tests import dense
from tests.inputs import make_single_cluster, make_points_df

# Small enough that a few hundred points need two levels of buckets and several tiles.
FINE_TILING = TilingConfig(bucket_points=30, fanout=5, tile_points=64, tile_queries=50)


def collect_neighbor_lists(results, unit: int = 0) -> tuple[np.ndarray, np.ndarray]:
    unit_rows = results[results["unit"] == unit].sort_values("cell_id")
    return np.vstack(unit_rows["neighbors"]) - unit * 100_000, np.vstack(
        unit_rows["distances"]
    )


def validate_and_compute_recall(
    results, true_distances: np.ndarray, k: int, unit: int = 0
) -> float:
    """Return recall@k after asserting that each list has k distinct neighbours with correct, ascending distances."""
    ids, distances = collect_neighbor_lists(results, unit)
    assert (
        ids.shape == (len(true_distances), k)
        and (np.diff(np.sort(ids)) > 0).all()
        and (np.diff(distances) >= 0).all()
    )
    np.testing.assert_allclose(
        distances, np.take_along_axis(true_distances, ids, axis=1), atol=1e-12
    )
    return np.mean(
        distances <= np.partition(true_distances, k - 1)[:, k - 1 : k] + 1e-12
    )


def test_leaf_search_is_exact_and_compares_smaller_fraction_of_pairs_as_input_grows(
    monkeypatch,
):
    pair_counts = []
    pair_fractions = []
    original_compare = leaves._compare
    monkeypatch.setattr(
        leaves,
        "_compare",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_compare(a, b),
    )
    for size in (2000, 8000):
        points = make_single_cluster(size)
        ids = np.arange(size)
        queries = Columns(cell_id=ids[:300], vec=points[:300])
        actual = next(nearest_in_tile(queries, Columns(cell_id=ids, vec=points), 20))
        expected = np.argsort(dense.distances(points[:300], points))[:, :20]
        np.testing.assert_array_equal(actual["neighbors"].to_pylist(), expected)
        pair_fractions.append(sum(pair_counts) / (300 * size))
        pair_counts.clear()
    assert pair_fractions[1] < 0.8 * pair_fractions[0] < 0.8


def test_probed_search_of_single_cluster_maintains_recall_at_near_linear_cost(
    spark, monkeypatch
):
    comparison_counter = spark.sparkContext.accumulator(0)
    original_gaps = PointIndex._gaps

    def spy_nearest_in_tile(probes, members, k):
        comparison_counter.add(len(probes.cell_id) * len(members.cell_id))
        return nearest_in_tile(probes, members, k)

    def spy_gaps(vectors, centroids):
        comparison_counter.add(len(vectors) * len(centroids.vec))
        return original_gaps(vectors, centroids)

    monkeypatch.setattr(neighbors, "nearest_in_tile", spy_nearest_in_tile)
    monkeypatch.setattr(PointIndex, "_gaps", staticmethod(spy_gaps))
    comparison_totals = []
    for size in (6000, 24_000):
        atlas = make_single_cluster(size)
        queries = make_single_cluster(size // 40, seed=1)
        index, comparison_counter.value = (
            InvertedListsBuilder()(make_points_df(spark, {0: atlas})),
            0,
        )
        results = index.search(30, make_points_df(spark, {0: queries})).toPandas()
        assert (
            validate_and_compute_recall(results, dense.distances(queries, atlas), 30)
            >= 0.95
        )
        comparison_totals.append(comparison_counter.value)
    assert (
        0 < comparison_totals[1] <= 6 * comparison_totals[0]
        and comparison_totals[1] < 24_000 * 600 / 5
    )


def test_probe_count_adapts_per_unit_and_restored_index_returns_same_results(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    near_collinear_points = np.outer(
        rng.normal(size=900), np.ones(20)
    ) + 0.01 * rng.normal(size=(900, 20))
    points_by_unit = {
        0: rng.normal(size=(900, 20)),
        1: near_collinear_points,
        2: np.ones((100, 20)),
        3: np.eye(20)[:4],
    }
    builder = InvertedListsBuilder(
        recall=0.97,
        min_probes=2,
        tiling=TilingConfig(bucket_points=25, fanout=7, tile_points=64),
    )
    index = builder(make_points_df(spark, points_by_unit))
    probes_by_unit = dict(index.probes.table.collect())
    results = index.search(30).toPandas()
    assert len(index.levels) == 2 and probes_by_unit[0] > 3 * probes_by_unit[1]
    for unit, points in points_by_unit.items():
        assert (
            validate_and_compute_recall(
                results, dense.distances(points, points), min(30, len(points)), unit
            )
            >= 0.95
        )

    save_tables(tmp_path, **index.tables())
    monkeypatch.delattr(PointIndex, "_divide")
    restored_results_df = restore_index(load_tables(spark, tmp_path)).search(
        30, make_points_df(spark, {0: points_by_unit[0]})
    )
    np.testing.assert_array_equal(
        collect_neighbor_lists(restored_results_df.toPandas()),
        collect_neighbor_lists(results),
    )


def test_recall_accounts_for_ties_and_missing_neighbor_lists(spark):
    def make_neighbors_df(*distance_lists):
        rows = [
            (0, cell_id, distances) for cell_id, distances in enumerate(distance_lists)
        ]
        return spark.createDataFrame(rows, ["unit", "cell_id", "distances"]).withColumn(
            "neighbors", F.lit([7, 8])
        )

    ground_truth_df = make_neighbors_df([1.0, 2.0], [1.0, 1.0], [1.0, 2.0])
    assert compute_search_recall(
        make_neighbors_df([1.0, 3.0], [1.0, 1.0]), ground_truth_df
    ).collect() == [(0, 3, 0.5)]


def test_probed_search_meets_recall_threshold_for_every_cell_type(spark, large_dir):
    recall_report = neighborhoods.search_recall_check(spark, large_dir).toPandas()
    assert (
        recall_report["n_cells"].sum() == len(dense.load_latent_vectors(large_dir)[0])
        and recall_report["recall"].min() >= 0.9
    )
