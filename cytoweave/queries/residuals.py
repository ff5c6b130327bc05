"""Sequencing depth model and Pearson residual queries for spots and beads. Slices are modelled independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import Dataset
from cytoweave.operators.blocks import CellBlocks, pack_cells
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.depth_model import (
    compute_analytic_residuals,
    compute_corrected_counts,
    compute_depth_correlations,
    fit_fixed_dispersion_model,
    select_most_variable,
    fit_regularised_model,
    build_residual_layer,
    compute_sparse_residuals,
)
from cytoweave.operators.ordering import sample_deterministically
from cytoweave.operators.pca import (
    explode_dims,
    compute_component_scores,
    fit_components,
)
from cytoweave.operators.quality import with_depth
from cytoweave.operators.variable import union_ranked_lists
from cytoweave.plans.annotation import fit_shared_space
from cytoweave.plans.reduction import N_RESIDUAL_FEATURES
from cytoweave.runtime import run_concurrently, materialize
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import SPATIAL_KEY, read_atlas, read_beads, read_spots

N_COMPONENTS = 30
N_SAMPLED_BEADS = 3000


def model_fit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 3,000 non-empty beads per slice for fitting its depth model."""
    beads = with_depth(read_beads(spark, data_dir)).cells.select(
        *SPATIAL_KEY, "n_count"
    )
    eligible = materialize(beads.filter(F.col("n_count") > 0))
    return sample_deterministically(
        eligible, ["slice_id"], ["barcode"], N_SAMPLED_BEADS
    )


def depth_model_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each slice's regularised depth model, including the residual variance per gene."""
    blocks = _load_spot_blocks(spark, data_dir)
    model = build_residual_layer(
        blocks, fit_regularised_model(blocks, floor_variance=False)
    ).model
    model = model.withColumns({"slice_id": F.col("unit"), "intercept": F.log("rate")})
    columns = [
        "slice_id",
        "feature",
        "n_detected",
        "gmean",
        "intercept",
        "dispersion",
        "residual_variance",
    ]
    return save_tables(output, model=model)["model"].select(*columns)


def pearson_residuals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute clipped, centred residuals of positive counts. Those of zeros can be derived from the saved tables."""
    layer = compute_analytic_residuals(_load_spot_blocks(spark, data_dir))
    depths = layer.blocks.cells.select("unit", "cell_id", *SPATIAL_KEY, "n_count")
    tables = save_tables(output, depths=depths, model=layer.model)
    residuals = compute_sparse_residuals(
        layer.blocks.counts("barcode"), tables["model"]
    ).withColumnRenamed("unit", "slice_id")
    return residuals.select(*SPATIAL_KEY, "feature", "mu", "centre", "residual")


def residual_variable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3,000 genes per slice, ranked by residual variance."""
    model = select_most_variable(
        compute_analytic_residuals(_load_spot_blocks(spark, data_dir)),
        N_RESIDUAL_FEATURES,
    ).model
    return model.select(
        F.col("unit").alias("slice_id"), "feature", "residual_variance", "rank"
    )


def corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each spot's counts to its slice's median depth and return the positive ones with their log1p values."""
    blocks = _load_spot_blocks(spark, data_dir)
    corrected = compute_corrected_counts(
        blocks, fit_fixed_dispersion_model(blocks), "barcode"
    )
    corrected = corrected.withColumnsRenamed({"unit": "slice_id", "umis": "corrected"})
    return corrected.select(
        *SPATIAL_KEY, "feature", "corrected", F.log1p("corrected").alias("value")
    )


def union_variable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate and deduplicate the per-slice variable gene lists for joint analysis."""
    merged = union_ranked_lists(
        compute_analytic_residuals(_load_spot_blocks(spark, data_dir)).model,
        N_RESIDUAL_FEATURES,
    )
    return merged.withColumnsRenamed(
        {"first_unit": "first_slice_id", "in_all_units": "in_all_slices"}
    )


def depth_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each gene's log-normalised values and depth model residuals with sequencing depth."""
    blocks = _load_spot_blocks(spark, data_dir)
    correlations = compute_depth_correlations(
        blocks, fit_fixed_dispersion_model(blocks)
    )
    return correlations.select(
        F.col("unit").alias("slice_id"), "feature", "mean_count", "r_log", "r_residual"
    )


def spot_residual_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA per slice on the residuals of its variable genes and return each spot's scores on 30 components."""
    layer = select_most_variable(
        compute_analytic_residuals(_load_spot_blocks(spark, data_dir)),
        N_RESIDUAL_FEATURES,
    )
    scores = compute_component_scores(layer, fit_components(layer, N_COMPONENTS))
    return explode_dims(_with_barcodes(scores, layer.blocks), "vec", "score").select(
        *SPATIAL_KEY, "dim", "score"
    )


def project_beads_on_atlas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project beads into the atlas PCA space as unit vectors, and save them with the atlas vectors and loadings."""

    def compute_residuals(dataset: Dataset, unit_col: str | None) -> DenseLayer:
        return compute_analytic_residuals(pack_cells(dataset, unit_col))

    atlas, beads = run_concurrently(
        spark,
        lambda: compute_residuals(read_atlas(spark, data_dir), None),
        lambda: compute_residuals(read_beads(spark, data_dir), "slice_id"),
    )
    space = fit_shared_space(atlas, beads, n_dims=N_COMPONENTS, tolerance=1e-12)
    tables = save_tables(
        output,
        beads=_with_barcodes(space.query, beads.blocks).select(*SPATIAL_KEY, "vec"),
        atlas=space.atlas.drop("unit"),
        loadings=space.loadings.drop("unit"),
    )
    n_fitted_dims = tables["loadings"].agg(F.max(F.size("loading"))).first()[0] or 0
    return explode_dims(tables["beads"], "vec", "score", n_fitted_dims)


def _load_spot_blocks(spark: SparkSession, data_dir: str) -> CellBlocks:
    return pack_cells(read_spots(spark, data_dir), "slice_id", carry=["barcode"])


def _with_barcodes(df: DataFrame, blocks: CellBlocks) -> DataFrame:
    return df.join(blocks.cells.select("cell_id", *SPATIAL_KEY), "cell_id")
