"""Compare incremental index and atlas updates with a full nearest-neighbor search."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cytoweave.__main__ import main
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.cell_rows import FeatureIndex
from cytoweave.operators.index_updates import update_index
from cytoweave.operators.inverted_lists import InvertedLists, InvertedListsBuilder
from cytoweave.operators.neighbors import PointIndex, TilingConfig
from cytoweave.operators.subset import filter_cells
from tests import dense
from tests.inputs import (
    make_dataset,
    make_single_cluster,
    make_gaussian_clusters,
    make_points_df,
)
from tests.test_search_structures import (
    collect_neighbor_lists,
    validate_and_compute_recall,
)

K = 8
small_index = partial(
    PointIndex, tiling=TilingConfig(bucket_points=50, tile_points=100, tile_queries=200)
)


def nearest_ids(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return ids[np.argsort(dense.distances(points, points), kind="stable")[:, :k]]


def make_exact_neighbors_df(spark, points: np.ndarray):
    ids = np.arange(len(points))
    distances = np.sort(dense.distances(points, points))[:, :K]
    neighbor_columns = {
        "neighbors": list(nearest_ids(points, ids, K)),
        "distances": list(distances),
    }
    return spark.createDataFrame(
        pa.table({"unit": 0 * ids, "cell_id": ids, **neighbor_columns})
    )


def test_upserts_and_deletes_match_full_search(spark):
    # Integer coordinates produce many distance ties and some duplicate points.
    before = make_gaussian_clusters(640, 6, 3)[0].round()
    after = before.copy()
    after[10:15] = before[100]
    index = small_index(make_points_df(spark, {0: before[:600]}))
    after_df = make_points_df(spark, {0: after})
    added = after_df.filter("cell_id >= 600 OR cell_id BETWEEN 10 AND 14")
    removed = spark.createDataFrame(
        [(0, cell) for cell in (0, 1, 1, 2, 10, 9999)], "unit bigint, cell_id bigint"
    )
    updated = update_index(
        index,
        make_exact_neighbors_df(spark, before[:600]),
        K,
        added,
        removed,
        small_index,
    )

    np.testing.assert_array_equal(
        collect_neighbor_lists(updated.lists.toPandas())[0],
        nearest_ids(after[3:], np.arange(3, 640), K),
    )
    assert updated.index.levels == index.levels and len(index.levels) == 1
    has_stale_neighbor = np.isin(
        nearest_ids(before[:600], np.arange(600), K), [0, 1, 2, *range(10, 15)]
    ).any(axis=1)
    expected = {
        *np.flatnonzero(has_stale_neighbor),
        *range(10, 15),
        *range(600, 640),
    } - {0, 1, 2}
    assert (
        sorted(updated.searched.toPandas()["cell_id"]) == sorted(expected)
        and len(expected) < 160
    )


def test_update_fills_short_neighbor_lists_and_rebuilds_oversized_index(spark):
    points = make_gaussian_clusters(300, 3, 4)[0].round()
    index = small_index(make_points_df(spark, {0: points[:5]}))
    added = make_points_df(spark, {0: points, 1: points[:20]}).filter("cell_id >= 5")
    updated = update_index(
        index,
        make_exact_neighbors_df(spark, points[:5]),
        K,
        added,
        added.limit(0),
        small_index,
    )
    actual = updated.lists.toPandas()
    for unit, size in enumerate((300, 20)):
        np.testing.assert_array_equal(
            collect_neighbor_lists(actual, unit)[0],
            nearest_ids(points[:size], np.arange(size), K),
        )
    assert updated.index.levels and not index.levels


def test_inverted_list_update_preserves_centroids_and_recall(spark):
    points = make_single_cluster(3000)
    builder = InvertedListsBuilder(recall=0, min_probes=10)
    cells = make_points_df(spark, {0: points})
    index = builder(cells.filter("cell_id < 2700"))
    added = cells.filter("cell_id >= 2700")
    updated = update_index(
        index,
        make_exact_neighbors_df(spark, points[:2700]),
        K,
        added,
        added.limit(0),
        builder,
    )
    assert (
        isinstance(updated.index, InvertedLists)
        and updated.index.levels == index.levels
    )
    actual = updated.lists.toPandas()
    distances = dense.distances(points, points)
    assert (
        validate_and_compute_recall(actual.query("cell_id < 2700"), distances[:2700], K)
        == 1
    )
    assert (
        validate_and_compute_recall(
            actual.query("cell_id >= 2700"), distances[2700:], K
        )
        >= 0.95
    )


def test_packing_subset_skips_counts_of_excluded_cells(spark, monkeypatch):
    subset = filter_cells(
        make_dataset(spark, np.ones((30, 4))), F.col("cell_id") % 3 == 0
    )
    row_counts = []
    original_gathered = FeatureIndex.gathered

    def gathered_spy(feature_index, rows, key):
        row_counts.append(rows.count())
        return original_gathered(feature_index, rows, key)

    monkeypatch.setattr(FeatureIndex, "gathered", gathered_spy)
    packed = pack_cells(subset).as_dataset().counts
    assert row_counts == [40]
    assert sorted(packed.collect()) == sorted(
        subset.counts.select(packed.columns).collect()
    )
