"""Normalisation, variable gene selection and PCA of the blood cells. No cells or genes are filtered out beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import DATA
from cytoweave.functions.expression import log_level
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.covariates import (
    fit_feature_regressions,
    with_scaled_residuals,
    with_covariate_scores,
)
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.normalize import (
    compute_feature_moments,
    with_log_normalized_layer,
    fit_scaling_model,
    with_log_values,
    with_scaled_values,
)
from cytoweave.operators.pca import (
    Components,
    explode_dims,
    compute_component_scores,
    get_extreme_cells,
    fit_components,
    get_top_loadings,
)
from cytoweave.operators.quality import with_quality_metrics
from cytoweave.operators.variable import rank_variable_features
from cytoweave.plans.reduction import build_scaled_variable_layer
from cytoweave.runtime import materialize
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import read_droplets, read_table

N_VARIABLE_GENES = 2000
N_COMPONENTS = 50
N_INSPECTED_COMPONENTS = 10
N_EXTREME_CELLS = 500
COVARIATES = ("n_count", "percent_mt")


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale positive counts to 10,000 UMIs per cell and apply ln(1 + x) to normalise for sequencing depth."""
    return with_log_normalized_layer(read_droplets(spark, data_dir)).layer(DATA)


def gene_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's detection count and the mean and variance of its raw and normalised values over all cells."""
    dataset = read_droplets(spark, data_dir)
    n_cells = dataset.cells.count()
    moments = compute_feature_moments(
        with_log_values(dataset), "gene_idx", n_cells, {"umis": "", "value": "norm_"}
    )
    min_cells_by_column = {
        "n_detected": 0,
        "mean": 1,
        "variance": 2,
        "norm_mean": 1,
        "norm_variance": 2,
    }
    defined_columns = [
        name for name, min_cells in min_cells_by_column.items() if n_cells >= min_cells
    ]
    return (
        dataset.features.select("gene_idx")
        .join(moments, "gene_idx", "left")
        .fillna(0, defined_columns)
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled value of each positive count, plus its gene's scaled zero to avoid a dense matrix."""
    dataset = with_log_normalized_layer(read_droplets(spark, data_dir))
    values = materialize(dataset.layer(DATA))
    scaled = with_scaled_values(
        values, fit_scaling_model(values, "gene_idx", dataset.cells.count()), "gene_idx"
    )
    return scaled.select("cell_id", "gene_idx", "scaled", "scaled_zero")


def regress_out_covariates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress expression on sequencing depth and mitochondrial percentage over the non-empty cells.

    Returns the fitted value and scaled residual of each positive count. Saves the ``covariates`` and per-gene
    ``models``, from which `with_scaled_residuals` can also compute the residuals of zero counts.
    """
    dataset = read_droplets(spark, data_dir)
    n_covariates = len(COVARIATES)
    cells = materialize(
        with_quality_metrics(dataset)
        .cells.filter("n_count > 0")
        .select("cell_id", *COVARIATES)
    )
    cells = with_covariate_scores(cells, COVARIATES)
    value = log_level(F.col("umis"), F.col("n_count")).alias("value")
    values = materialize(
        dataset.counts.join(cells, "cell_id").select(
            "cell_id", "gene_idx", "scores", value
        )
    )
    tables = save_tables(
        output,
        covariates=cells,
        models=fit_feature_regressions(values, "gene_idx", cells.count(), n_covariates),
    )
    scaled = with_scaled_residuals(values, tables["models"], "gene_idx", n_covariates)
    return scaled.select("cell_id", "gene_idx", "fitted", "scaled")


def variable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-constant genes by variance relative to the mean-variance trend, flagging the top 2,000 and top 10."""
    dataset = read_droplets(spark, data_dir)
    ranked = rank_variable_features(dataset.counts, "gene_idx", dataset.cells.count())
    return ranked.withColumns(
        {
            "is_variable": F.col("rank") <= N_VARIABLE_GENES,
            "is_top10": F.col("rank") <= 10,
        }
    )


def pca_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each cell's scores on 50 principal components of the scaled variable genes.

    Saves the ``scores``, the ``loadings`` and the explained variance (``spread``).
    """
    layer, components = _fit_pca(spark, data_dir, N_COMPONENTS)
    tables = save_tables(
        output,
        scores=compute_component_scores(layer, components.loadings).drop("unit"),
        loadings=components.loadings.select(
            F.col("feature").alias("gene_idx"), "loading"
        ),
        spread=components.spread.drop("unit"),
    )
    return explode_dims(tables["scores"], "vec", "score")


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest- and five lowest-loading genes on the first two components, to help interpret them."""
    return _get_leading_loadings(spark, data_dir, 5, balanced=True)


def pca_loading_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 genes by absolute loading on the first two components, which reveals one-sided components."""
    return _get_leading_loadings(spark, data_dir, 30, balanced=False)


def pca_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's spread and explained variance ratio, for choosing how many components to keep."""
    return _fit_pca(spark, data_dir, N_COMPONENTS)[1].spread.drop("unit")


def pca_extreme_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 250 highest- and 250 lowest-scoring cells on each of the first ten components."""
    return _get_component_extremes(
        *_fit_pca(spark, data_dir, N_INSPECTED_COMPONENTS)
    ).select("dim", "side", "rank", "cell_id", "score")


def component_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled values of the 30 top-loading genes in the most extreme cells, for the first ten components."""
    layer, components = _fit_pca(spark, data_dir, N_INSPECTED_COMPONENTS)
    cells = (
        _get_component_extremes(layer, components)
        .select("dim", "cell_id", "score")
        .distinct()
    )
    grid = materialize(
        cells.join(
            get_top_loadings(components.loadings, N_INSPECTED_COMPONENTS, 15), "dim"
        )
    )

    grid_counts = layer.blocks.counts().join(grid, ["cell_id", "feature"], "left_semi")
    values = grid_counts.select(
        "cell_id", "feature", log_level(F.col("umis"), F.col("n_count")).alias("value")
    )
    scaled = with_scaled_values(
        grid.join(values, ["cell_id", "feature"], "left"), layer.model, "feature"
    )
    return scaled.select(
        "dim",
        "cell_id",
        F.col("feature").alias("gene_idx"),
        "score",
        "loading",
        "scaled",
    )


def _fit_pca(
    spark: SparkSession, data_dir: str, n_components: int
) -> tuple[DenseLayer, Components]:
    layer, _ = build_scaled_variable_layer(
        pack_cells(read_droplets(spark, data_dir), keep_empty=True), N_VARIABLE_GENES
    )
    return layer, fit_components(layer, n_components)


def _get_leading_loadings(
    spark: SparkSession, data_dir: str, n_genes: int, balanced: bool
) -> DataFrame:
    _, components = _fit_pca(spark, data_dir, 2)
    top_loadings = get_top_loadings(
        components.loadings, 2, n_genes, balanced
    ).withColumnRenamed("feature", "gene_idx")
    annotated_loadings = top_loadings.join(
        read_table(spark, data_dir, "genes"), "gene_idx"
    )
    return annotated_loadings.select(
        "dim", "side", "rank", "gene_idx", "symbol", "loading"
    )


def _get_component_extremes(layer: DenseLayer, components: Components) -> DataFrame:
    cells_per_side = min(N_EXTREME_CELLS, layer.blocks.sizes.total) // 2
    return get_extreme_cells(
        compute_component_scores(layer, components.loadings),
        N_INSPECTED_COMPONENTS,
        cells_per_side,
    )
