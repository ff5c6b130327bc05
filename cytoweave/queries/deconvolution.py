"""Queries for each stage of deconvolving beads into the reference atlas's cell types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.operators.deconvolution import (
    classify_doublets,
    deep_placed_beads,
    mixture_weights,
    split_counts,
    type_profiles,
)
from cytoweave.operators.metadata import add_metadata, unpivot_labels
from cytoweave.operators.quality import with_cell_totals, with_depth
from cytoweave.operators.summaries import compute_label_positions
from cytoweave.plans.bead_analysis import DECOMPOSITION
from cytoweave.plans.decomposition import (
    decomposable_blocks,
    held_out_doublets,
    marker_profiles,
)
from cytoweave.runtime import materialize
from cytoweave.sources.datasets import save_dataset
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import SPATIAL_KEY, read_atlas, read_beads


def atlas_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference profiles for beads: each gene's mean fraction of the recorded library size per cell type."""
    return type_profiles(read_atlas(spark, data_dir))


def deconvolution_beads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the beads eligible for deconvolution (with coordinates and at least 100 UMIs) and their raw counts."""
    eligible_beads = save_dataset(
        deep_placed_beads(with_depth(read_beads(spark, data_dir))), output
    )
    return with_cell_totals(eligible_beads).cells.select(
        *SPATIAL_KEY, "x", "y", "n_count", "n_feature"
    )


def deconvolution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-type-specific genes detected on the beads, flagging those also suitable for per-bead fits."""
    return marker_profiles(read_beads(spark, data_dir), read_atlas(spark, data_dir))[1]


def platform_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each gene's capture efficiency per slice, relative to the atlas.

    Saves the factors with the cell type proportions and corrected profiles.
    """
    _, platform = decomposable_blocks(
        read_beads(spark, data_dir), read_atlas(spark, data_dir)
    )
    return save_tables(
        output,
        factors=platform.factors.select("slice_id", "feature", "observed", "factor"),
        proportions=platform.proportions,
        profiles=platform.corrected_profiles,
    )["factors"]


def bead_type_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every eligible bead as a maximum-likelihood non-negative mixture of all cell types."""
    weights = mixture_weights(
        *decomposable_blocks(read_beads(spark, data_dir), read_atlas(spark, data_dir))
    )
    return weights.select(*SPATIAL_KEY, "celltype", "n_count", "weight", "share")


def deconvolve_doublets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify eligible beads as singlets or doublets and assign cell types; save all beads with this metadata."""
    beads = read_beads(spark, data_dir)
    columns = [*SPATIAL_KEY, "n_count", *DECOMPOSITION]
    classified = classify_doublets(
        *decomposable_blocks(beads, read_atlas(spark, data_dir))
    ).select(*columns)
    saved_beads = save_tables(output, beads=add_metadata(beads, classified).cells)[
        "beads"
    ]
    return saved_beads.filter(F.col("spot_class").isNotNull()).select(*columns)


def doublet_type_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save spatial maps of the beads' first and second cell types, and place each type's label at its median bead."""
    type_columns = ["first_type", "second_type"]
    point_columns = [*SPATIAL_KEY, "x", "y"]
    classified = classify_doublets(
        *decomposable_blocks(read_beads(spark, data_dir), read_atlas(spark, data_dir))
    )
    beads = save_tables(
        output, beads=classified.select(*point_columns, "spot_class", *type_columns)
    )["beads"]
    labelled = unpivot_labels(beads, type_columns, point_columns, "group_by")
    axes = {"x": "label_x", "y": "label_y"}
    labels = compute_label_positions(
        labelled, ["slice_id", "group_by", "label"], ["barcode"], axes
    )
    return labels.withColumnsRenamed({"label": "celltype", "n_cells": "n_beads"})


def deconvolution_holdout_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate deconvolution on synthetic doublets (summed pairs of atlas cells) using the other donors' profiles.

    Saves the synthetic ``beads`` and the ``confusion`` table of true versus predicted cell type pairs, by class.
    """
    predictions = materialize(held_out_doublets(read_atlas(spark, data_dir)))
    confusion = predictions.groupBy(
        "celltype", "partner_type", "spot_class", "first_type", "second_type"
    )
    return save_tables(
        output,
        beads=predictions,
        confusion=confusion.agg(F.count("*").alias("n_beads")),
    )["beads"]


def split_doublet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bead's counts of type-specific genes by cell type, so that a doublet can be analysed as two cells."""
    blocks, platform = decomposable_blocks(
        read_beads(spark, data_dir), read_atlas(spark, data_dir)
    )
    counts_by_type = split_counts(
        blocks, materialize(classify_doublets(blocks, platform)), platform
    )
    return counts_by_type.select(
        *SPATIAL_KEY, "spot_class", "celltype", "feature", "expected_umis"
    )
