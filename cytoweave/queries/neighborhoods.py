"""Neighbour graph, clustering and layout queries on the precomputed latent vectors of the atlas cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.functions.vectors import (
    is_nonzero_vector,
    is_valid_vector,
    truncate_vector,
    l2_normalize,
)
from cytoweave.operators import layout
from cytoweave.operators.clustering import find_clusters, sweep_clusters
from cytoweave.operators.graphs import (
    build_fuzzy_edges,
    build_collapsed_snn_graph,
    build_snn_graph,
)
from cytoweave.operators.inverted_lists import (
    InvertedListsBuilder,
    compute_search_recall,
)
from cytoweave.operators.metadata import unpivot_labels
from cytoweave.operators.neighbor_descent import NeighborDescent
from cytoweave.operators.neighbors import (
    PointIndex,
    build_neighbor_lists,
    explode_neighbors,
    to_points,
    with_self_first,
)
from cytoweave.operators.summaries import get_feature_values, compute_label_positions
from cytoweave.runtime import Lookup, run_concurrently, materialize
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import read_atlas, read_table

LATENT_DIMS = 30
GRAPH_DIMS = 10
GRAPH_NEIGHBORS = 20
LAYOUT_NEIGHBORS = 30
GROUPINGS = ("subclass", "celltype", "donor")
# Marker genes for well-known brain structures.
BRAIN_MARKERS = ("Qelm", "Zuvr", "Vyxo1")


def latent_points(cells: DataFrame, n_dims: int = LATENT_DIMS) -> DataFrame:
    """Convert cells with a complete latent vector to points, truncated to the first `n_dims` dimensions."""
    return to_points(cells, "latent", LATENT_DIMS).withColumn(
        "vec", truncate_vector(F.col("vec"), n_dims)
    )


def nonzero_latent_points(cells: DataFrame) -> DataFrame:
    """Return `latent_points` excluding zero vectors, for which cosine distance is undefined."""
    return latent_points(cells).filter(is_nonzero_vector(F.col("vec")))


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's exact 20 nearest neighbours in the first 10 dimensions, with the cell itself ranked first."""
    points = latent_points(_read_atlas_cells(spark, data_dir), GRAPH_DIMS)
    return explode_neighbors(build_neighbor_lists(points, GRAPH_NEIGHBORS)).drop("unit")


def knn_graph_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each cell's 20 nearest neighbours in all 30 dimensions in near-linear time (recall about 95%+)."""
    points = latent_points(_read_atlas_cells(spark, data_dir))
    return explode_neighbors(NeighborDescent()(points, GRAPH_NEIGHBORS)).drop("unit")


def search_recall_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inverted-list (IVF) search by measuring its recall@20 against exact search, per cell type.

    Probes are configured for the whole atlas, so recall may be lower for rare or diffuse cell types.
    """
    cells = _read_atlas_cells(spark, data_dir)
    ivf_index = InvertedListsBuilder()(materialize(latent_points(cells)))
    exact_index = PointIndex(
        ivf_index.located, ivf_index.tiling, levels=ivf_index.levels
    )
    approx_knn, exact_knn = run_concurrently(
        spark,
        lambda: ivf_index.search(GRAPH_NEIGHBORS),
        lambda: exact_index.search(GRAPH_NEIGHBORS),
    )
    return compute_search_recall(
        approx_knn,
        exact_knn.join(cells.select("cell_id", "celltype"), "cell_id"),
        by=["celltype"],
    )


def snn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared nearest neighbour (SNN) graph for clustering, weighted by Jaccard overlap of 20-NN sets."""
    points = latent_points(_read_atlas_cells(spark, data_dir), GRAPH_DIMS)
    return build_snn_graph(build_neighbor_lists(points, GRAPH_NEIGHBORS)).drop("unit")


def modularity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the SNN graph at resolution 0.5 and return each cell's cluster with the overall modularity."""
    index = PointIndex(
        materialize(latent_points(_read_atlas_cells(spark, data_dir), GRAPH_DIMS))
    )
    graph = build_collapsed_snn_graph(with_self_first(index.search(GRAPH_NEIGHBORS)))
    clustering = find_clusters(index, graph, resolution=0.5)
    return (
        Lookup(clustering.quality(), ["unit"])
        .attach(clustering.clusters)
        .select("cell_id", "cluster", "modularity")
    )


def cluster_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with 10 and 30 dimensions at three resolutions to show sensitivity to these parameters."""
    return sweep_clusters(
        latent_points(_read_atlas_cells(spark, data_dir)),
        (10, 30),
        (0.4, 0.8, 1.2),
        GRAPH_NEIGHBORS,
    )


def fuzzy_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symmetric, locally scaled cosine neighbour graph that the layout aims to preserve."""
    points = nonzero_latent_points(_read_atlas_cells(spark, data_dir)).withColumn(
        "vec", l2_normalize(F.col("vec"))
    )
    return build_fuzzy_edges(
        build_neighbor_lists(points, LAYOUT_NEIGHBORS), LAYOUT_NEIGHBORS
    ).select("src", "dst", "weight")


def neighbor_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D embedding of the cells that preserves local neighbourhoods."""
    return layout.neighbor_layout(
        nonzero_latent_points(_read_atlas_cells(spark, data_dir)), LAYOUT_NEIGHBORS
    ).drop("unit")


def embedding_label_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each cell's position and groups, and return each group's median position for label placement."""
    point_cols = ["cell_id", "pos_1", "pos_2"]
    cells = save_tables(
        output,
        cells=_filter_complete_latent(_read_atlas_cells(spark, data_dir)).select(
            *point_cols, *GROUPINGS
        ),
    )["cells"]
    labelled = unpivot_labels(cells, GROUPINGS, point_cols, "group_by")
    return compute_label_positions(
        labelled,
        ["group_by", "label"],
        ["cell_id"],
        {"pos_1": "label_1", "pos_2": "label_2"},
    )


def embedding_feature_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised expression of `BRAIN_MARKERS` with each cell's position, including zeros."""
    values = _filter_complete_latent(
        get_feature_values(read_atlas(spark, data_dir), BRAIN_MARKERS)
    )
    return values.select(
        "cell_id", F.col("name").alias("feature"), "pos_1", "pos_2", "value"
    )


def _read_atlas_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "atlas_cells")


def _filter_complete_latent(cells: DataFrame) -> DataFrame:
    """Keep rows with a complete latent vector and add its first two elements as `pos_1` and `pos_2`."""
    position_cols = {
        f"pos_{axis + 1}": F.get("latent", axis).cast("double") for axis in (0, 1)
    }
    return cells.filter(is_valid_vector(F.col("latent"), LATENT_DIMS)).withColumns(
        position_cols
    )
