"""Normalization, PCA, clustering and layout steps shared by all three analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import Dataset
from cytoweave.functions.columns import long_zero
from cytoweave.functions.vectors import truncate_vector
from cytoweave.operators.blocks import CellBlocks
from cytoweave.operators.clustering import find_clusters
from cytoweave.operators.cones import ConeIndex
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.depth_model import (
    select_most_variable,
    fit_regularised_model,
    build_residual_layer,
)
from cytoweave.operators.graphs import CellGraph, build_collapsed_snn_graph
from cytoweave.operators.layout import neighbor_layout
from cytoweave.operators.metadata import add_metadata
from cytoweave.operators.neighbor_descent import NeighborDescent
from cytoweave.operators.neighbors import PointIndex, with_self_first
from cytoweave.operators.normalize import fit_block_scaling_model, scaled_block
from cytoweave.operators.pca import (
    Components,
    embed_all_cells,
    fit_components,
    fit_joint_components,
)
from cytoweave.operators.variable import rank_variable_features, union_ranked_lists
from cytoweave.runtime import collect_bounded, run_concurrently, materialize

N_RESIDUAL_FEATURES = 3000
N_NEIGHBORS = 20
# PCA convergence tolerance. A residual of this size is accurate enough for building neighbor graphs.
COMPONENT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Reduction:
    """A dense layer, its principal components, and each cell's PCA scores as points."""

    layer: DenseLayer
    components: Components
    points: DataFrame

    def leading(self, n_dims: int) -> DataFrame:
        return self.points.withColumn("vec", truncate_vector(F.col("vec"), n_dims))

    def attach_to(self, dataset: Dataset) -> Dataset:
        """Add the scores as the ``pca`` cell table, along with the ``features``, ``loadings`` and ``spread`` models."""
        return dataset.with_cell_tables(pca=self.points).with_models(
            features=self.layer.model,
            loadings=self.components.loadings,
            spread=self.components.spread,
        )


def build_scaled_variable_layer(
    blocks: CellBlocks, n_features: int = 2000
) -> tuple[DenseLayer, DataFrame]:
    """Return the log-normalized, scaled layer of the most variable features, and the full feature ranking.

    Expects a dataset that is not split into units.
    """
    ranking, scaling_model = run_concurrently(
        blocks.cells.sparkSession,
        lambda: rank_variable_features(blocks.tallies(), "feature", blocks.sizes.total),
        lambda: materialize(fit_block_scaling_model(blocks)),
    )
    model = scaling_model.join(
        ranking.filter(F.col("rank") <= n_features), "feature", "left_semi"
    )
    return DenseLayer(blocks, model, scaled_block, n_features), ranking


def normalize_blocks(blocks: CellBlocks, n_sample: int = 5000) -> DenseLayer:
    """Fit a regularized depth model per unit on up to `n_sample` cells and return the residuals."""
    return build_residual_layer(blocks, fit_regularised_model(blocks, n_sample))


def reduce_layer(layer: DenseLayer, n_dims: int) -> Reduction:
    """Run PCA separately for each unit, keeping the top `n_dims` components."""
    components = fit_components(layer, n_dims, COMPONENT_TOLERANCE)
    return Reduction(layer, components, embed_all_cells(layer, components, n_dims))


def reduce_units(residuals: DenseLayer, n_dims: int = 30) -> Reduction:
    """Run PCA separately for each unit on the residuals of its most variable features."""
    reduction = reduce_layer(
        select_most_variable(residuals, N_RESIDUAL_FEATURES), n_dims
    )
    return Reduction(residuals, reduction.components, reduction.points)


def reduce_jointly(residuals: DenseLayer, n_dims: int = 30) -> Reduction:
    """Run a joint PCA on the union of all units' variable features. All resulting points are assigned to unit 0."""
    feature_union = union_ranked_lists(residuals.model, N_RESIDUAL_FEATURES).select(
        "feature"
    )
    features = sorted(row.feature for row in collect_bounded(feature_union, "genes"))
    components = fit_joint_components(residuals, features, n_dims, COMPONENT_TOLERANCE)
    points = embed_all_cells(residuals, components.loadings.drop("unit"), n_dims)
    return Reduction(
        residuals, components, materialize(points.withColumn("unit", long_zero()))
    )


def with_layout(
    dataset: Dataset, index: PointIndex, approximate: bool = False
) -> Dataset:
    """Add the ``layout`` cell table.

    With `approximate`, a near-linear search that misses a few neighbors is used regardless of data size.
    """
    search = (
        NeighborDescent()
        if approximate
        else lambda _, k: with_self_first(ConeIndex(index).search(k))
    )
    return dataset.with_cell_tables(
        layout=neighbor_layout(index.points, search=search).drop("unit")
    )


def with_clusters(
    dataset: Dataset, index: PointIndex, resolution: float, approximate: bool = False
) -> Dataset:
    """Add the ``cluster`` column, the ``snn`` graph and the ``snn_vertices`` cell table; see `get_snn_graph`."""
    neighbor_lists = (
        NeighborDescent()(index.points, N_NEIGHBORS)
        if approximate
        else with_self_first(index.search(N_NEIGHBORS))
    )
    graph = build_collapsed_snn_graph(neighbor_lists)
    clustered = add_metadata(
        dataset, find_clusters(index, graph, resolution).clusters.drop("unit")
    )
    return clustered.with_graphs(snn=graph.edges).with_cell_tables(
        snn_vertices=graph.vertex_of
    )


def get_snn_graph(clustered: Dataset) -> CellGraph:
    """Return the shared nearest neighbor graph added by `with_clusters`. Identical cells may share a vertex."""
    return CellGraph(clustered.cell_tables["snn_vertices"], clustered.graphs["snn"])


def with_clusters_and_layout(
    dataset: Dataset, points: DataFrame, resolution: float, approximate: bool = False
) -> Dataset:
    """Run `with_clusters` and `with_layout` concurrently on a shared index."""
    index = PointIndex(points)
    clustered, layout_dataset = run_concurrently(
        points.sparkSession,
        lambda: with_clusters(dataset, index, resolution, approximate),
        lambda: with_layout(dataset, index, approximate),
    )
    return clustered.with_cell_tables(layout=layout_dataset.cell_tables["layout"])


def build_clustered_dataset(
    reduction: Reduction, resolution: float, n_dims: int = 30, approximate: bool = False
) -> Dataset:
    """Build a dataset of a reduction's cells and models, with clusters and a layout from its top `n_dims` components."""
    dataset = reduction.attach_to(reduction.layer.blocks.as_dataset())
    return with_clusters_and_layout(
        dataset, reduction.leading(n_dims), resolution, approximate
    )


def get_cells_with_layout(dataset: Dataset) -> DataFrame:
    """Return the cell metadata joined with ``layout_1`` and ``layout_2``."""
    return dataset.cells.join(dataset.cell_tables["layout"], list(dataset.cell_key))
