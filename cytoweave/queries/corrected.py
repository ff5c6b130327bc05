"""Spatial expression maps and marker genes from depth-corrected counts.

Sequencing depth correlates with anatomy, so raw counts would mostly reflect differences in depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import COUNTS, Dataset
from cytoweave.functions.geometry import has_finite_coordinates
from cytoweave.functions.statistics import bonferroni
from cytoweave.operators.autocorrelation import (
    binned_morans_i,
    binned_weight_moments,
    morans_i,
    most_significant,
    pack_along_curve,
    pack_by_grid,
    weight_moments,
)
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.depth_model import (
    compute_analytic_residuals,
    build_corrected_dataset,
    fit_fixed_dispersion_model,
    select_most_variable,
)
from cytoweave.operators.markers import (
    WILCOXON_COLUMNS,
    compare_groups,
    most_significant_markers,
)
from cytoweave.operators.neighbors import PointIndex
from cytoweave.operators.summaries import cap_at_quantile, get_layer_values
from cytoweave.plans.reduction import normalize_blocks, reduce_units, with_clusters
from cytoweave.plans.spot_analysis import SpotSettings
from cytoweave.queries.neighborhoods import BRAIN_MARKERS
from cytoweave.queries.tissue import N_CANDIDATES
from cytoweave.runtime import Lookup, run_concurrently, materialize
from cytoweave.sources.datasets import save_dataset
from cytoweave.sources.slices import with_image_positions
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import SPATIAL_KEY, read_beads, read_spots, read_table

N_SPATIAL_GENES = 6
N_MAPPED_MARKERS = 3
SECOND_CLUSTER = 6


def corrected_spot_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-spot expression of the brain markers and each slice's top six spatially variable genes.

    Saves all spots with their corrected assay.
    """
    residuals = compute_analytic_residuals(
        pack_along_curve(read_spots(spark, data_dir))
    )
    spots, moran_stats = run_concurrently(
        spark,
        lambda: save_dataset(
            build_corrected_dataset(residuals.blocks, residuals.model), output
        ),
        lambda: materialize(morans_i(select_most_variable(residuals, N_CANDIDATES))),
    )
    spatial_genes = most_significant(
        moran_stats, weight_moments(residuals.blocks), N_SPATIAL_GENES
    )
    marker_genes = residuals.blocks.units.table.select(
        "unit", F.explode(F.lit(list(BRAIN_MARKERS))).alias("feature")
    )
    grouped_genes = spatial_genes.unionByName(
        marker_genes, allowMissingColumns=True
    ).groupBy("unit", "feature")
    values = _get_spatial_values(
        spots, grouped_genes.agg(F.min("rank").alias("spatial_rank"))
    )
    return with_image_positions(values, read_table(spark, data_dir, "slices")).select(
        *SPATIAL_KEY,
        "feature",
        "spatial_rank",
        "x",
        "y",
        "image_x",
        "image_y",
        "n_count",
        "corrected",
        "value",
    )


def corrected_bead_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-bead expression of each slice's top six spatially variable genes, with outliers capped.

    Saves all beads with their corrected assay.
    """
    residuals = compute_analytic_residuals(pack_by_grid(read_beads(spark, data_dir)))
    beads, moran_stats = run_concurrently(
        spark,
        lambda: save_dataset(
            build_corrected_dataset(residuals.blocks, residuals.model), output
        ),
        lambda: materialize(
            binned_morans_i(select_most_variable(residuals, N_CANDIDATES))
        ),
    )
    spatial_genes = most_significant(
        moran_stats, binned_weight_moments(residuals.blocks), N_SPATIAL_GENES
    )
    values = _get_spatial_values(
        beads,
        spatial_genes.select("unit", "feature", F.col("rank").alias("spatial_rank")),
    )
    columns = [*SPATIAL_KEY, "feature", "spatial_rank", "x", "y", "corrected", "value"]
    capped = cap_at_quantile(
        values.select(*columns), ["slice_id", "feature"], ["barcode"], 0.95
    )
    return capped.select(*columns, "cutoff", "capped")


def corrected_cluster_markers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find differentially expressed genes between each slice's computed clusters 5 and 6, or its last two if fewer.

    Saves them as ``markers``. ``top_maps`` holds each slice's three most significant at every spot with coordinates.
    """
    blocks = pack_cells(read_spots(spark, data_dir), "slice_id")
    model = materialize(fit_fixed_dispersion_model(blocks))
    spots, reduction = run_concurrently(
        spark,
        lambda: build_corrected_dataset(blocks, model),
        lambda: reduce_units(normalize_blocks(blocks)),
    )
    spots = with_clusters(
        spots, PointIndex(reduction.points), SpotSettings().resolution
    )

    second_cluster = F.least(F.max("cluster"), F.lit(SECOND_CLUSTER))
    cluster_pairs = spots.cells.groupBy("unit").agg(
        (second_cluster - 1).alias("cluster_1"), second_cluster.alias("cluster_2")
    )
    cluster_pairs = Lookup(
        cluster_pairs.join(
            model.groupBy("unit").agg(F.count("*").alias("n_modelled")), "unit"
        ),
        ["unit"],
    )
    group = F.when(F.col("cluster") == F.col("cluster_1"), 1).when(
        F.col("cluster") == F.col("cluster_2"), 2
    )
    comparison = compare_groups(
        spots.with_cells(cluster_pairs.attach(spots.cells)),
        group,
        by=["unit"],
        level=F.col("umis"),
    )
    adjusted_p = bonferroni(F.col("neg_log10_p"), F.col("n_modelled"))
    markers = materialize(
        cluster_pairs.attach(comparison.filter("group = 1")).withColumn(
            "p_val_adj", adjusted_p
        )
    )

    top_markers = most_significant_markers(
        markers, "unit", "feature", N_MAPPED_MARKERS
    ).select("unit", "rank", "feature")
    return save_tables(
        output,
        markers=markers.select(
            F.col("unit").alias("slice_id"),
            "feature",
            "cluster_1",
            "cluster_2",
            *WILCOXON_COLUMNS,
        ),
        top_maps=_get_spatial_values(spots, top_markers).select(
            *SPATIAL_KEY, "rank", "feature", "x", "y", "corrected", "value"
        ),
    )["markers"]


def _get_spatial_values(dataset: Dataset, selected_features: DataFrame) -> DataFrame:
    """Return the ``corrected`` count and log ``value`` of each unit's selected features at cells with coordinates."""
    counts = get_layer_values(dataset, selected_features, ["unit"], COUNTS).filter(
        has_finite_coordinates()
    )
    return counts.withColumn("value", F.log1p("umis")).withColumnRenamed(
        "umis", "corrected"
    )
