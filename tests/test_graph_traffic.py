"""Tests for the shuffle and aggregation overhead of building the clustering and layout graphs."""

import numpy as np
import pytest

from cytoweave.operators import graphs
from cytoweave.operators.neighbors import build_neighbor_lists
from cytoweave.runtime import materialize
from tests.inputs import make_points_df
from tests.traffic import shuffled


@pytest.fixture(scope="module")
def lists(spark):
    points = np.random.default_rng(0).normal(size=(2000, 30))
    return materialize(build_neighbor_lists(make_points_df(spark, {0: points}), 20))


def test_fuzzy_graph_shuffle_bytes_per_directed_edge_are_bounded(spark, lists):
    with shuffled(spark) as shuffle_metrics:
        materialize(graphs.build_fuzzy_edges(lists, 20))
    assert 0 < shuffle_metrics.n_bytes < 30 * 2000 * 19


def test_snn_plan_does_not_aggregate_candidate_pairs(lists, capsys):
    graphs.shared_neighbor_edges(lists).explain()
    aggregates = [
        line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line
    ]
    assert aggregates and not any("dst" in line for line in aggregates)
