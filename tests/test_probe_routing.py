"""Tests that queries select which child buckets to probe, across all parent buckets, before the shuffle."""

import numpy as np

from cytoweave.operators import inverted_lists
from cytoweave.operators.neighbors import TilingConfig
from tests.inputs import make_points_df
from tests.traffic import shuffled


def test_pruned_child_buckets_are_not_shuffled_and_tiling_does_not_change_results(
    spark, monkeypatch
):
    points_df = make_points_df(
        spark, {0: np.random.default_rng(0).normal(size=(1500, 20))}
    )
    tiling = TilingConfig(bucket_points=8, fanout=14, tile_points=64)
    index = inverted_lists.InvertedListsBuilder(recall=0, min_probes=8, tiling=tiling)(
        points_df
    )
    with shuffled(spark) as shuffle_metrics:
        baseline = sorted(index.search(2).collect())
    assert len(index.levels) == 2 and 0 < shuffle_metrics.n_rows < 1500 * 8 * 6
    monkeypatch.setattr(inverted_lists, "TILE_PROBES", 1000)
    assert sorted(index.search(2).collect()) == baseline


def test_large_query_sets_are_not_replicated_to_each_probed_list(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1700, 20))
    vectors[:100] = 1
    points_df = make_points_df(spark, {0: vectors[:1500], 1: vectors[1500:]})
    tiling = TilingConfig(bucket_points=12, fanout=14, tile_points=64)
    index = inverted_lists.InvertedListsBuilder(recall=0, min_probes=12, tiling=tiling)(
        points_df
    )
    results = []
    shuffle_row_counts = []
    for max_queries in (1500, 200):
        monkeypatch.setattr(inverted_lists, "MAX_TRAVELLING_QUERIES", max_queries)
        with shuffled(spark) as shuffle_metrics:
            results.append(sorted(index.search(14).collect()))
        shuffle_row_counts.append(shuffle_metrics.n_rows)
    assert (
        len(index.levels) == 2
        and results[0] == results[1]
        and shuffle_row_counts[1] < shuffle_row_counts[0] / 2
    )
