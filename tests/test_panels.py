"""Tests for exact neighbour search in large units: correctness against brute force, and shuffle volume."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoweave.arrow import Columns
from cytoweave.operators import panels
from cytoweave.operators.neighbors import PointIndex, TilingConfig
from tests import dense
from tests.inputs import make_gaussian_clusters, make_points_df
from tests.traffic import shuffled

TILING = TilingConfig(bucket_points=30, tile_points=64)


def test_unclustered_points_are_not_replicated_to_every_bucket(spark):
    points = np.random.default_rng(0).normal(size=(1500, 30))
    index = PointIndex(make_points_df(spark, {0: points}), TILING)
    with shuffled(spark) as shuffle_metrics:
        actual = index.search(10).toPandas().sort_values("cell_id")
    np.testing.assert_array_equal(
        np.vstack(actual["neighbors"])[:, 1:], dense.nearest_neighbor_indices(points, 9)
    )
    assert 0 < shuffle_metrics.n_bytes < 5 * points.nbytes


def test_search_across_slabs_panels_and_lanes_matches_single_tile(spark, monkeypatch):
    for name, size in {
        "SLAB_POINTS": 50,
        "LANE_SLABS": 6,
        "MIN_PANEL_QUERIES": 100,
    }.items():
        monkeypatch.setattr(panels, name, size)
    grid_points = np.random.default_rng(1).integers(3, size=(500, 3)).astype(float)
    points_df = make_points_df(
        spark, {0: make_gaussian_clusters(400, 4, 3)[0], 1: grid_points, 2: np.eye(3)}
    )
    assert sorted(PointIndex(points_df, TILING).search(25).collect()) == sorted(
        PointIndex(points_df).search(25).collect()
    )


@pytest.mark.parametrize(
    "scale, apart", [(1, 0), (1, 1e9), (1e-40, 0), (1e40, 0), (1e-30, 1e10)]
)
def test_single_precision_search_is_exact_at_any_scale(scale, apart):
    points = scale * make_gaussian_clusters(600, 3, 8)[0]
    ids = np.arange(600)
    points[::3] += apart

    def get_first_row(batches) -> dict:
        return {name: np.ravel(column[0]) for name, column in next(batches).items()}

    slab = get_first_row(
        panels._pack_slab(Columns(bucket=ids % 6, cell_id=ids, vec=points))
    )
    panel = get_first_row(
        panels._pack_panel(
            Columns(cell_id=ids, vec=points, radius=np.full(600, np.inf))
        )
    )
    actual = next(panels._search_lane([Columns(unit=0, panel=0, **slab, **panel)], 7))
    expected = np.argsort(
        np.linalg.norm(points[:, None] - points, axis=2), kind="stable"
    )[:, :7]
    np.testing.assert_array_equal(actual["neighbors"].to_pylist(), expected)


def test_radius_search_shuffles_each_query_once(spark):
    points = np.random.default_rng(2).normal(size=(1000, 30))
    points_df = make_points_df(spark, {0: points})
    index = PointIndex(points_df, TILING)
    with shuffled(spark) as shuffle_metrics:
        neighbors_df = index.search_within(5, points_df.selectExpr("*", "5D AS radius"))
        neighbors_by_cell = dict(neighbors_df.select("cell_id", "neighbors").collect())
    for cell_id, distances in enumerate(dense.distances(points, points)):
        assert neighbors_by_cell[cell_id] == [
            neighbor
            for neighbor in np.argsort(distances)[:5]
            if distances[neighbor] <= 5
        ]
    assert 0 < shuffle_metrics.n_rows < 3 * len(points)


def test_only_small_query_sets_use_multiple_lanes(spark, monkeypatch):
    for name, size in {
        "SLAB_POINTS": 50,
        "LANE_SLABS": 2,
        "MIN_PANEL_QUERIES": 100,
    }.items():
        monkeypatch.setattr(panels, name, size)
    points_df = make_points_df(
        spark, {0: np.random.default_rng(3).integers(4, size=(1000, 4)).astype(float)}
    )
    index = PointIndex(points_df, TILING)
    expected = sorted(PointIndex(points_df).search(9).collect())
    for n_queries, n_lanes in ((1000, 1), (100, 8)):
        queries_df = points_df.filter(f"cell_id < {n_queries}").selectExpr(
            "*", "double('inf') AS radius"
        )
        assert (
            panels.search_in_panels(
                queries_df, n_queries, index.located, index.sizes.table, 9
            )[1]
            == n_lanes
        )
        assert sorted(index.search(9, queries_df).collect()) == expected[:n_queries]


def test_first_slab_of_large_unit_samples_all_clusters_and_search_stays_exact(
    spark, monkeypatch
):
    for name, size in {"SLAB_POINTS": 100, "OPENING_POINTS": 80}.items():
        monkeypatch.setattr(panels, name, size)
    cell_types = np.arange(600) % 4
    points_df = make_points_df(
        spark,
        {
            0: np.random.default_rng(4).integers(3, size=(600, 4))
            + 50.0 * cell_types[:, None]
        },
    )
    index = PointIndex(points_df, TILING)
    ids_per_slab = [
        slab.ids
        for slab in panels._build_slabs(
            index.located, index.sizes.table, with_opening=True
        ).collect()
    ]
    assert np.bincount(cell_types[ids_per_slab[0]], minlength=4).min() >= 9
    assert sorted(np.concatenate(ids_per_slab)) == list(range(600))
    assert sorted(index.search(9).collect()) == sorted(
        PointIndex(points_df).search(9).collect()
    )


def test_unit_slabs_are_read_only_by_assigned_tasks(spark, monkeypatch):
    monkeypatch.setattr(panels, "MIN_PANEL_QUERIES", 100)
    points_df = make_points_df(
        spark, dict(enumerate(np.random.default_rng(5).normal(size=(4, 200, 3))))
    )
    actual = (
        PointIndex(points_df, TILING)
        .search(5)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({(row.unit, row.task) for row in actual}) == 8
    assert sorted(row[:-1] for row in actual) == sorted(
        PointIndex(points_df).search(5).collect()
    )


def test_only_oversized_bucket_is_shuffled(spark):
    points_df = make_points_df(
        spark,
        {
            0: np.vstack(
                [np.zeros((100, 3)), np.random.default_rng(6).normal(size=(900, 3))]
            )
        },
    )
    index = PointIndex(
        points_df.selectExpr("*", "if(cell_id < 100, 0, cell_id div 50) AS bucket"),
        TILING,
        levels=(),
    )
    assert index.sizes.extent("n_points").most == 100
    with shuffled(spark) as shuffle_metrics:
        members = index._members(5).collect()
    assert sorted(row.cell_id for row in members) == [*range(5), *range(100, 1000)]
    assert shuffle_metrics.n_rows <= 100
