"""Queries for tissue slice maps, anatomical crops and spatially variable genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.functions.expression import log_total_counts
from cytoweave.functions.geometry import has_finite_coordinates
from cytoweave.operators.autocorrelation import (
    FAST_ORDER,
    binned_morans_i,
    morans_i,
    most_significant,
    pack_along_curve,
    pack_by_grid,
    strongest_patterns,
    weight_moments,
)
from cytoweave.operators.blocks import BLOCK_CELLS, CellBlocks
from cytoweave.operators.counts import materialize_counts
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.depth_model import (
    compute_analytic_residuals,
    select_most_variable,
)
from cytoweave.operators.markers import find_markers, most_significant_markers
from cytoweave.operators.normalize import with_log_normalized_layer
from cytoweave.operators.quality import with_cell_totals, with_depth
from cytoweave.operators.spatial import (
    BOUNDS_COLUMNS,
    crop,
    compute_grid_averages,
    compute_slice_bounds,
)
from cytoweave.operators.summaries import (
    cap_at_quantile,
    summarize_distributions,
    get_feature_values,
    compute_label_positions,
    get_layer_values,
)
from cytoweave.queries.neighborhoods import BRAIN_MARKERS
from cytoweave.sources.datasets import save_dataset
from cytoweave.sources.slices import with_image_positions
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import SPATIAL_KEY, read_beads, read_spots, read_table

BEAD_MAP_GENES = (*BRAIN_MARKERS, "Jarq2", "Wolx3", "Xemb4")
HIGHLIGHTED_GROUPS = (1, 6, 13)
N_CANDIDATES = 1000


def bead_depth_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bead's position, depth and log depth, to show how sequencing depth varies across the tissue."""
    beads = with_depth(read_beads(spark, data_dir)).with_cell_column(
        "log_n_count", log_total_counts(F.col("n_count"))
    )
    return beads.cells.select(*SPATIAL_KEY, "x", "y", "n_count", "log_n_count")


def bead_depth_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log depth distribution of each slice's non-empty beads, to reveal low-depth slices."""
    depths_df = bead_depth_map(spark, data_dir).select(
        *SPATIAL_KEY, F.col("log_n_count").alias("value")
    )
    return summarize_distributions(
        depths_df, ["slice_id"], ["barcode"]
    ).withColumnRenamed("n_cells", "n_beads")


def region_depth_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spot depth per slice and region. Depth correlates with anatomy, so it is not just technical noise."""
    spots_df = with_depth(read_spots(spark, data_dir)).cells.dropna(
        subset=["region_no"]
    )
    depths_df = spots_df.select(
        *SPATIAL_KEY, "region_no", F.col("n_count").cast("double").alias("value")
    )
    return summarize_distributions(
        depths_df, ["slice_id", "region_no"], ["barcode"]
    ).withColumnRenamed("n_cells", "n_spots")


def crop_cortex(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crop each slice to the cortex by region, bounding box and diagonal line; save it and return its spots."""
    cortex = save_dataset(crop(read_spots(spark, data_dir)), output)
    return with_cell_totals(cortex).cells.select(
        *SPATIAL_KEY, "region_no", "x", "y", "n_count", "n_feature"
    )


def spatial_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized brain marker expression per spot with finite coordinates, in low-resolution image pixels."""
    expression_df = get_feature_values(
        read_spots(spark, data_dir), BRAIN_MARKERS
    ).filter(has_finite_coordinates())
    positioned_df = with_image_positions(
        expression_df, read_table(spark, data_dir, "slices")
    )
    return positioned_df.select(
        *SPATIAL_KEY, F.col("name").alias("feature"), "image_x", "image_y", "value"
    )


def region_marker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expression of each slice's top three region 5 vs. 6 markers at every spot with finite coordinates."""
    spots = materialize_counts(read_spots(spark, data_dir))
    markers_df = find_markers(spots, "region_no", [5], [6], by=["slice_id"])
    top_markers_df = most_significant_markers(
        markers_df, "slice_id", "feature", 3
    ).select("slice_id", "rank", "feature")
    expression_df = get_layer_values(
        with_log_normalized_layer(spots), top_markers_df, ["slice_id"]
    ).filter(has_finite_coordinates())
    return expression_df.select(*SPATIAL_KEY, "rank", "feature", "x", "y", "value")


def spatial_group_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save spots with finite coordinates and return each region's label position, highlight flag and slice bounds."""
    is_highlighted = F.coalesce(
        F.col("region_no").isin(*HIGHLIGHTED_GROUPS), F.lit(False)
    ).alias("highlighted")
    spots_df = read_table(spark, data_dir, "spots").filter(has_finite_coordinates())
    spots_df = save_tables(output, spots=spots_df.select("*", is_highlighted))["spots"]
    region_key = ["slice_id", "region_no"]
    labels_df = compute_label_positions(
        spots_df.dropna(subset=region_key),
        region_key,
        ["barcode"],
        {"x": "label_x", "y": "label_y"},
    )
    labels_df = compute_slice_bounds(spots_df).attach(labels_df)
    return labels_df.select(
        *region_key,
        F.col("n_cells").alias("n_spots"),
        "label_x",
        "label_y",
        is_highlighted,
        *BOUNDS_COLUMNS,
    )


def quantile_capped_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expression of six genes at every bead with finite coordinates.

    Values are capped per slice and gene at the 95th percentile of the positive values.
    """
    expression_df = get_feature_values(
        read_beads(spark, data_dir), BEAD_MAP_GENES
    ).filter(has_finite_coordinates())
    expression_df = expression_df.select(
        *SPATIAL_KEY, F.col("name").alias("feature"), "x", "y", "value"
    )
    capped_df = cap_at_quantile(
        expression_df, ["slice_id", "feature"], ["barcode"], 0.95
    )
    return capped_df.select(*SPATIAL_KEY, "feature", "x", "y", "cutoff", "capped")


def bead_grid_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bead position and mean gene counts per bin of a 100 by 100 grid over each slice."""
    return compute_grid_averages(read_beads(spark, data_dir))


def morans_i_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I on residuals of each slice's 1,000 most variable genes, over spots with finite coordinates."""
    return _format_morans_i(
        morans_i(
            _select_candidate_features(pack_along_curve(read_spots(spark, data_dir)))
        )
    )


def top_spatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six genes per slice with the most significant spatial autocorrelation."""
    layer = _select_candidate_features(pack_along_curve(read_spots(spark, data_dir)))
    return most_significant(
        morans_i(layer), weight_moments(layer.blocks), 6
    ).withColumnRenamed("unit", "slice_id")


def morans_i_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I for each bead slice's 1,000 most variable genes, using bin means on a 100 by 100 grid."""
    stats_df = binned_morans_i(
        _select_candidate_features(pack_by_grid(read_beads(spark, data_dir)))
    )
    return _format_morans_i(stats_df).withColumnRenamed("n_points", "n_bins")


def spatial_gene_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expression of each slice's top six genes by binned Moran's I at every bead with finite coordinates.

    Values are capped as in `quantile_capped_map`.
    """
    beads = materialize_counts(read_beads(spark, data_dir))
    ranked_df = strongest_patterns(
        binned_morans_i(_select_candidate_features(pack_by_grid(beads))), 6
    )
    top_genes_df = ranked_df.filter("is_top").select(
        F.col("unit").alias("slice_id"), "rank", "feature"
    )
    expression_df = get_layer_values(
        with_log_normalized_layer(beads), top_genes_df, ["slice_id"]
    ).filter(has_finite_coordinates())
    capped_df = cap_at_quantile(
        expression_df, ["slice_id", "feature"], ["barcode"], 0.95
    )
    return capped_df.select(*SPATIAL_KEY, "rank", "feature", "x", "y", "capped")


def morans_i_beads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bead-level Moran's I for each slice's 1,000 most variable genes, approximating distant beads."""
    blocks = pack_along_curve(read_beads(spark, data_dir), BLOCK_CELLS)
    return _format_morans_i(morans_i(_select_candidate_features(blocks), FAST_ORDER))


def _select_candidate_features(blocks: CellBlocks) -> DenseLayer:
    return select_most_variable(compute_analytic_residuals(blocks), N_CANDIDATES)


def _format_morans_i(stats_df: DataFrame) -> DataFrame:
    return stats_df.select(
        F.col("unit").alias("slice_id"), "feature", "n_points", "morans_i"
    )
