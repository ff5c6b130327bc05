"""Marker gene queries for sorter gates, computed clusters and annotated regions. Ungrouped cells are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import Dataset
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.counts import materialize_counts
from cytoweave.operators.depth_model import (
    build_corrected_dataset,
    fit_fixed_dispersion_model,
)
from cytoweave.operators.markers import (
    ROC_COLUMNS,
    WILCOXON_COLUMNS,
    MarkerLimits,
    find_all_markers,
    find_markers,
    group_fold_changes,
    level_by_stored_total,
    top_markers,
)
from cytoweave.operators.names import resolve_symbols
from cytoweave.operators.quality import (
    QualityLimits,
    filter_min_support,
    with_quality_metrics,
    materialize_cells,
)
from cytoweave.operators.subset import filter_cells
from cytoweave.operators.summaries import (
    get_feature_values,
    build_group_heatmap,
    compute_violin_stats,
)
from cytoweave.plans.cluster_report import VIOLIN_COUNT_GENES, VIOLIN_DATA_GENES
from cytoweave.plans.guided_clustering import cluster_cells
from cytoweave.sources.tables import read_droplets, read_spots


def fold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest detection rates and fold changes per gate and gene, and flag the testable genes."""
    changes = group_fold_changes(
        read_droplets(spark, data_dir), F.col("gate")
    ).withColumnRenamed("group", "gate")
    return changes.withColumn("testable", MarkerLimits().testable())


def markers_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes up- or downregulated in gate 2 versus all other gates, with Wilcoxon rank-sum p-values."""
    return find_markers(read_droplets(spark, data_dir), "gate", [2]).select(
        "gene_idx", *WILCOXON_COLUMNS
    )


def markers_between_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes differentially expressed in gate 5 versus gates 0 and 3, with Wilcoxon rank-sum p-values."""
    return find_markers(read_droplets(spark, data_dir), "gate", [5], [0, 3]).select(
        "gene_idx", *WILCOXON_COLUMNS
    )


def all_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the significant positive markers of each gate versus all other gates."""
    return find_all_markers(read_droplets(spark, data_dir), "gate").select(
        "gate", "gene_idx", *WILCOXON_COLUMNS
    )


def markers_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each positive marker of gate 0 as a one-vs-rest classifier, with ROC power from 0 (random) to 1 (ideal)."""
    limits = MarkerLimits(min_log2fc=0.25, only_positive=True)
    return find_markers(
        read_droplets(spark, data_dir), "gate", [0], limits=limits
    ).select("gene_idx", *ROC_COLUMNS)


def top_markers_after_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-support and QC filters to the raw counts and return the top 10 markers per gate."""
    cells = _load_qc_gated_cells(spark, data_dir)
    markers = _find_top_markers(cells).join(cells.features, "gene_idx")
    return markers.select(
        "gate", "rank", "gene_idx", "symbol", "avg_log2fc", "neg_log10_p"
    )


def marker_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled expression of each gate's top markers in QC-passing cells, with both axes ordered by gate."""
    cells = _load_qc_gated_cells(spark, data_dir)
    return build_group_heatmap(cells, _find_top_markers(cells), "gate").drop(
        "marker_of"
    )


def cluster_marker_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled expression of each cluster's top markers in QC-passing cells, with both axes ordered by cluster."""
    cells = materialize_cells(
        materialize_counts(cluster_cells(read_droplets(spark, data_dir)))
    )
    return build_group_heatmap(cells, _find_top_markers(cells, "cluster"), "cluster")


def region_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes differentially expressed between regions 5 and 6, testing each slice separately."""
    spots = materialize_counts(read_spots(spark, data_dir))
    markers = find_markers(spots, "region_no", [5], [6], by=["slice_id"])
    return markers.select("slice_id", "feature", *WILCOXON_COLUMNS)


def corrected_region_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markers between regions 5 and 6 on depth-corrected counts, since sequencing depth varies with anatomy."""
    blocks = pack_cells(read_spots(spark, data_dir), "slice_id")
    spots = build_corrected_dataset(blocks, fit_fixed_dispersion_model(blocks))
    markers = find_markers(
        spots, "region_no", [5], [6], by=["slice_id"], level=F.col("umis")
    )
    return markers.select("slice_id", "feature", *WILCOXON_COLUMNS)


def expression_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and a 20-bin log-scale histogram of selected genes per gate, including zeros."""
    dataset = read_droplets(spark, data_dir)
    genes = resolve_symbols(dataset.features, VIOLIN_DATA_GENES + VIOLIN_COUNT_GENES)
    return compute_violin_stats(
        get_feature_values(dataset, genes).dropna(subset=["gate"]),
        "gate",
        VIOLIN_COUNT_GENES,
    )


def _load_qc_gated_cells(spark: SparkSession, data_dir: str) -> Dataset:
    dataset = materialize_cells(
        with_quality_metrics(filter_min_support(read_droplets(spark, data_dir)))
    )
    return filter_cells(dataset, QualityLimits().passes() & F.col("gate").isNotNull())


def _find_top_markers(cells: Dataset, column: str = "gate") -> DataFrame:
    limits = MarkerLimits(min_log2fc=1, only_positive=True)
    return top_markers(
        find_all_markers(cells, column, limits, level=level_by_stored_total()),
        column,
        "gene_idx",
    )
