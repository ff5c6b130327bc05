"""Validate clusters against sequential Louvain and held-out labels."""

import numpy as np
import pytest
from cytoweave.operators.graphs import build_collapsed_snn_graph
from cytoweave.queries import neighborhoods
from tests import dense

LAYOUT_COLUMNS = ["layout_1", "layout_2"]


def assert_good_partition(
    graph: np.ndarray, labels: np.ndarray, reported_modularity: float, resolution: float
) -> None:
    assert dense.is_numbered_by_size(labels)
    assert reported_modularity == pytest.approx(
        dense.modularity(graph, labels, resolution)
    )
    assert (
        reported_modularity
        >= dense.modularity(
            graph, dense.sequential_louvain(graph, resolution), resolution
        )
        - 0.02
    )

    membership = np.eye(labels.max() + 1)[labels]
    cluster_weights = membership.T @ graph @ membership / graph.sum()
    merge_gains = 2 * (
        cluster_weights
        - resolution
        * np.outer(cluster_weights.sum(axis=0), cluster_weights.sum(axis=0))
    )
    assert np.triu(merge_gains, 1).max() <= 0.001


def test_atlas_clusters(spark, data_dir):
    cells = (
        neighborhoods.modularity_clusters(spark, data_dir)
        .toPandas()
        .sort_values("cell_id")
    )
    graph = dense.shared_neighbor_graph(dense.load_latent_vectors(data_dir)[1][:, :10])
    assert_good_partition(
        graph, cells["cluster"].to_numpy(), cells["modularity"].unique().item(), 0.5
    )


def test_cluster_parameter_sweep(spark, data_dir):
    _, vectors = dense.load_latent_vectors(data_dir)
    rows = (
        neighborhoods.cluster_parameter_sweep(spark, data_dir)
        .toPandas()
        .sort_values("cell_id")
    )
    settings = rows.groupby(["n_dims", "resolution"])
    assert set(settings.groups) == {
        (n_dims, resolution) for n_dims in (10, 30) for resolution in (0.4, 0.8, 1.2)
    }
    for (n_dims, resolution), cells in settings:
        assert cells["n_clusters"].unique().item() == cells["cluster"].nunique()
        graph = dense.shared_neighbor_graph(vectors[:, :n_dims])
        assert_good_partition(
            graph,
            cells["cluster"].to_numpy(),
            cells["modularity"].unique().item(),
            resolution,
        )
