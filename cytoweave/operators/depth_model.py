"""Negative-binomial models of gene counts as a function of sequencing depth, and their Pearson residuals.

For each unit and feature, ``mu = rate * depth`` and ``variance = mu + dispersion * mu^2``, floored at
``min_variance``. Zero counts also have residuals, so residuals are represented as a `DenseLayer`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.arrow import ARRAYS, Columns, KernelOutput, map_groups, map_rows
from cytoweave.dataset import COUNTS, DATA, Assay, Dataset
from cytoweave.functions.columns import sum_columns
from cytoweave.functions.expression import SCALE_FACTOR
from cytoweave.operators.blocks import CellBlocks, to_long_columns
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.ordering import sample_deterministically, sampling_hash
from cytoweave.runtime import Lookup, checkpoint, materialize

CORRECTED_ASSAY = "corrected"
MIN_CELLS = 5
CELLS_PER_SQUARED_CLIP = 30
MAX_RARE_RESIDUAL = 5
SMOOTHING_KNOTS = 256
BANDWIDTH_FACTOR = 3
OUTLIER_THRESHOLD = 5


def fit_fixed_dispersion_model(
    blocks: CellBlocks, theta: float = 100.0, min_cells: int = MIN_CELLS
) -> DataFrame:
    """Fit the closed-form model: each feature's rate is its fraction of the unit's UMIs, with a shared dispersion."""
    features = blocks.feature_sums(total=attrgetter("umis")).filter(
        F.col("n_detected") >= min_cells
    )
    return blocks.units.attach(features).select(
        "unit",
        "feature",
        F.col("unit_cells").alias("n_cells"),
        (F.col("total") / F.col("unit_cells")).alias("mean_count"),
        (F.col("total") / F.col("unit_depth")).alias("rate"),
        F.lit(1 / theta).alias("dispersion"),
        F.lit(0.0).alias("min_variance"),
    )


def fit_regularised_model(
    blocks: CellBlocks,
    n_sample: int = 5000,
    min_cells: int = MIN_CELLS,
    floor_variance: bool = True,
) -> DataFrame:
    """Estimate rate and dispersion from up to `n_sample` cells per unit, then smooth both over the geometric mean.

    Per-feature method-of-moments estimates would absorb biological variation. Pooling them across features of
    similar abundance keeps only the depth effect. With `floor_variance`, a typical count in a rare gene can't
    produce a residual above `MAX_RARE_RESIDUAL`.
    """
    estimates = _estimate_moments(blocks, n_sample).filter(
        F.col("n_detected") >= min_cells
    )
    min_variance = F.lit(0.0)
    if floor_variance:
        estimates = estimates.join(_compute_median_counts(blocks), "unit")
        min_variance = F.pow(F.col("median_count") / MAX_RARE_RESIDUAL, 2)
    schema = (
        f"feature {blocks.feature_type}, n_cells bigint, n_detected bigint, gmean double, "
        "rate double, dispersion double, min_variance double"
    )
    return map_groups(
        estimates.withColumn("min_variance", min_variance),
        ["unit"],
        _regularise,
        schema,
    )


def _compute_median_counts(blocks: CellBlocks) -> DataFrame:
    """Compute each unit's ``median_count`` of positive counts from a histogram of their few distinct values."""

    def count_values(packed: Iterator[Columns]) -> KernelOutput:
        for block in packed:
            values, frequencies = np.unique(block.umis, return_counts=True)
            yield {"unit": block.unit, "umis": values, "n": frequencies}

    histograms = map_rows(
        blocks.packed.select("unit", ARRAYS),
        count_values,
        "unit bigint, umis double, n bigint",
    )
    return histograms.groupBy("unit").agg(
        F.percentile("umis", 0.5, F.col("n")).alias("median_count")
    )


def _estimate_moments(blocks: CellBlocks, n_sample: int) -> DataFrame:
    """Estimate the geometric mean (all cells) and the rate and dispersion (sampled cells) per unit and feature.

    Blocks identify sampled cells using the highest sampled hash as a threshold, which avoids joining the counts
    with the sample.
    """
    sample = blocks.cells
    if blocks.sizes.most > n_sample:
        sample = sample_deterministically(sample, ["unit"], blocks.sample_key, n_sample)
    depth = F.col("n_count").cast("double")
    sample_stats = sample.groupBy("unit").agg(
        F.max(sampling_hash(blocks.sample_key)).alias("last_draw"),
        F.sum(depth).alias("sample_depth"),
        F.sum(depth * depth).alias("depth_squares"),
        F.avg(depth).alias("mean_depth"),
    )
    sample_stats = Lookup(sample_stats, ["unit"])

    def mask_unsampled(block: Columns) -> np.ndarray:
        return block.umis * (block.draws <= block.last_draw)[block.rows]

    features = replace(blocks, packed=sample_stats.attach(blocks.packed)).feature_sums(
        log_sum=lambda block: np.log1p(block.umis),
        total=mask_unsampled,
        excess=lambda block: mask_unsampled(block) * (block.umis - 1),
        cross=lambda block: mask_unsampled(block) * block.depths[block.rows],
    )
    # The expected value of sum((count - mu)^2 - count) is dispersion * sum(mu^2).
    rate = F.col("total") / F.col("sample_depth")
    mu_squares = rate * rate * F.col("depth_squares")
    excess_variance = F.col("excess") - 2 * rate * F.col("cross") + mu_squares
    estimates = {
        "n_cells": F.col("unit_cells"),
        # Round so that identical counts give the same mean regardless of summation order.
        "gmean": F.expm1(F.round("log_sum", 10) / F.col("unit_cells")),
        "rate": rate,
        "dispersion": F.greatest(F.try_divide(excess_variance, mu_squares), F.lit(0.0)),
    }
    return sample_stats.attach(blocks.units.attach(features)).withColumns(estimates)


def _regularise(features: Columns) -> KernelOutput:
    """Smooth one unit's estimates, first transforming each to be nearly independent of the mean."""
    gmean = features.gmean
    detected = features.rate > 0
    rate = gmean / features.mean_depth
    dispersion = np.zeros(len(gmean))
    if detected.any():
        smooth = partial(
            _fit_robust_trend, np.log10(gmean[detected]), at=np.log10(gmean)
        )
        rate = np.exp(smooth(np.log(features.rate[detected] / gmean[detected]))) * gmean
        dispersion = (
            np.expm1(smooth(np.log1p(gmean * features.dispersion)[detected])) / gmean
        )
    yield {**vars(features), "rate": rate, "dispersion": dispersion}


def _fit_robust_trend(x: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fit a Gaussian kernel regression and evaluate it at `at`, down-weighting outliers such as marker genes."""
    bandwidth = max(BANDWIDTH_FACTOR * 0.9 * x.std() * len(x) ** -0.2, 1e-3)
    knots = np.linspace(at.min(), at.max(), SMOOTHING_KNOTS)
    exponent = -0.5 * ((knots[:, None] - x) / bandwidth) ** 2
    kernel = np.exp(exponent - exponent.max(axis=1, keepdims=True))

    def smooth(
        values: np.ndarray, weights: np.ndarray, eval_points: np.ndarray
    ) -> np.ndarray:
        return np.interp(
            eval_points, knots, kernel @ (weights * values) / (kernel @ weights)
        )

    weights = np.ones(len(x))
    for _ in range(2):
        abs_residuals = np.abs(y - smooth(y, weights, x))
        weights = np.where(
            abs_residuals <= OUTLIER_THRESHOLD * smooth(abs_residuals, weights, x),
            1.0,
            1e-9,
        )
    return smooth(y, weights, at)


def raw_residuals(counts: np.ndarray, depths: np.ndarray, model: Columns) -> np.ndarray:
    """Compute Pearson residuals, (count - mu) / sd, for a dense cells-by-features block."""
    mu = np.outer(depths, model.rate)
    return (counts - mu) / np.sqrt(
        np.maximum(mu * (1 + model.dispersion * mu), model.min_variance)
    )


def centred_residuals(
    counts: np.ndarray, depths: np.ndarray, model: Columns
) -> np.ndarray:
    """Clip residuals symmetrically to the model's ``clip`` and subtract their mean over the unit."""
    return (
        np.clip(raw_residuals(counts, depths, model), -model.clip[0], model.clip[0])
        - model.centre
    )


def build_residual_layer(blocks: CellBlocks, model: DataFrame) -> DenseLayer:
    """Build the layer of clipped, centred residuals for a depth model in one pass over the blocks.

    For N cells, adds these model columns: ``clip`` = sqrt(N/30), ``centre``, ``residual_variance`` (of residuals
    clipped to sqrt(N)) and ``rank`` (1-based within the unit, by descending residual variance).
    """
    clip = F.sqrt(F.col("n_cells") / CELLS_PER_SQUARED_CLIP)
    layer = DenseLayer.of(blocks, model.withColumn("clip", clip), raw_residuals)

    def compute_partial_sums(
        block: Columns, model: Columns, residuals: np.ndarray
    ) -> dict:
        limit = np.sqrt(model.n_cells[0])
        clipped = np.clip(residuals, -limit, limit)
        return {
            "feature": model.feature,
            "wide": clipped.sum(axis=0),
            "wide_squares": np.einsum("ij,ij->j", clipped, clipped),
            "narrow": np.clip(residuals, -model.clip[0], model.clip[0]).sum(axis=0),
        }

    sum_cols = ("wide", "wide_squares", "narrow")
    sums = layer.map_pieces(
        compute_partial_sums,
        f"feature {blocks.feature_type}, " + ", ".join(f"{n} double" for n in sum_cols),
    )
    sums = sums.groupBy("unit", "feature").agg(*sum_columns(*sum_cols))
    n = F.col("n_cells")
    variance = F.try_divide(
        F.greatest(F.col("wide_squares") - F.pow("wide", 2) / n, F.lit(0.0)), n - 1
    )
    rank_window = Window.partitionBy("unit").orderBy(
        F.round("residual_variance", 9).desc(), "feature"
    )
    ranked_model = (
        layer.model.join(sums, ["unit", "feature"])
        .withColumns({"centre": F.col("narrow") / n, "residual_variance": variance})
        .withColumn("rank", F.row_number().over(rank_window))
    )
    return replace(
        layer, model=checkpoint(ranked_model.drop(*sum_cols)), formula=centred_residuals
    )


def compute_analytic_residuals(blocks: CellBlocks) -> DenseLayer:
    """Compute residuals under the closed-form depth model, which needs no sampling or smoothing."""
    return build_residual_layer(blocks, fit_fixed_dispersion_model(blocks))


def select_most_variable(residuals: DenseLayer, n_features: int) -> DenseLayer:
    """Filter a layer from `build_residual_layer` to each unit's `n_features` most variable features."""
    return residuals.where(F.col("rank") <= n_features)


def compute_sparse_residuals(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``mu``, the centred ``residual`` and the feature's parameters to the rows of `CellBlocks.counts`."""
    parameters = model.select(
        "unit", "feature", "rate", "dispersion", "min_variance", "clip", "centre"
    )
    joined = Lookup(parameters, ["unit", "feature"]).attach(counts)
    mu = F.col("n_count") * F.col("rate")
    residual = (F.col("umis") - mu) / F.sqrt(
        F.greatest(mu * (1 + F.col("dispersion") * mu), "min_variance")
    )
    clipped = F.greatest(F.least(residual, "clip"), -F.col("clip"))
    return joined.withColumns({"mu": mu, "residual": clipped - F.col("centre")})


def compute_corrected_counts(
    blocks: CellBlocks, model: DataFrame, *carried: str
) -> DataFrame:
    """Correct every cell's counts to its unit's median depth, returning the columns of `CellBlocks.counts`.

    Each residual is converted back to an integer count at that depth. Only positive results are kept; a zero count
    in a low-depth cell can become positive.
    """
    # Depths are integers with low cardinality, so the median's partial aggregates stay small.
    medians = blocks.cells.groupBy("unit").agg(
        F.median("n_count").alias("median_depth")
    )
    unfloored_model = model.select(
        "unit", "feature", "rate", "dispersion", F.lit(0.0).alias("min_variance")
    )

    def correct_counts(block: Columns, model: Columns, residuals: np.ndarray) -> dict:
        mu = model.rate * model.median_depth
        corrected = np.floor(
            mu + residuals * np.sqrt(mu * (1 + model.dispersion * mu)) + 0.5
        )
        rows, columns = np.nonzero(corrected > 0)
        return to_long_columns(
            block,
            rows,
            pa.array(model.feature).take(columns),
            corrected[rows, columns],
            carried,
        )

    layer = DenseLayer.of(blocks, unfloored_model.join(medians, "unit"), raw_residuals)
    return layer.map_pieces(correct_counts, blocks.entry_schema(carried))


def build_corrected_assay(blocks: CellBlocks, model: DataFrame) -> Assay:
    """Build an assay for `CellBlocks.as_dataset` with materialized `compute_corrected_counts` and their log1p."""
    corrected = materialize(
        compute_corrected_counts(blocks, model).select("cell_id", "feature", "umis")
    )
    log_counts = corrected.select("cell_id", "feature", F.log1p("umis").alias("value"))
    return Assay(
        "feature",
        {COUNTS: corrected, DATA: log_counts},
        model.select("feature").distinct(),
    )


def build_corrected_dataset(blocks: CellBlocks, model: DataFrame) -> Dataset:
    """Build a dataset with the raw counts and a default ``corrected`` assay from `build_corrected_assay`."""
    return (
        blocks.as_dataset()
        .with_assay(CORRECTED_ASSAY, build_corrected_assay(blocks, model))
        .with_default_assay(CORRECTED_ASSAY)
    )


def compute_depth_correlations(blocks: CellBlocks, model: DataFrame) -> DataFrame:
    """Add each feature's correlation with depth to the model, including zero counts: ``r_log`` for log-normalised
    values and ``r_residual`` for clipped residuals. A correlation is null if either variable is constant.
    """

    def compute_partial_stats(
        block: Columns, model: Columns, counts: np.ndarray
    ) -> dict:
        clip = np.sqrt(model.n_cells[0] / CELLS_PER_SQUARED_CLIP)
        log_values = np.zeros_like(counts)
        np.log1p(
            counts / block.depths[:, None] * SCALE_FACTOR,
            out=log_values,
            where=counts > 0,
        )
        stats = {"feature": model.feature}
        for name, values in (
            ("log", log_values),
            ("residual", raw_residuals(counts, block.depths, model).clip(-clip, clip)),
        ):
            stats |= {
                f"{name}_sum": values.sum(axis=0),
                f"{name}_squares": np.einsum("ij,ij->j", values, values),
                f"{name}_cross": (block.depths - model.mean_depth[0]) @ values,
                f"{name}_min": values.min(axis=0),
                f"{name}_max": values.max(axis=0),
            }
        return stats

    def pearson(name: str) -> Column:
        n = F.first("n_cells")
        sum_sq_dev = F.sum(f"{name}_squares") - F.pow(F.sum(f"{name}_sum"), 2) / n
        has_variance = (F.max(f"{name}_max") - F.min(f"{name}_min") > 1e-12) & (
            sum_sq_dev > 0
        )
        return F.when(
            has_variance,
            F.try_divide(
                F.sum(f"{name}_cross"),
                F.sqrt(sum_sq_dev * n * F.first("depth_variance")),
            ),
        )

    depth_stats = blocks.cells.groupBy("unit").agg(
        F.avg("n_count").alias("mean_depth"),
        F.var_pop("n_count").alias("depth_variance"),
    )
    layer = DenseLayer.of(
        blocks, model.join(depth_stats, "unit"), lambda counts, depths, model: counts
    )
    statistics = ("sum", "squares", "cross", "min", "max")
    schema_fields = [
        f"{name}_{statistic} double"
        for name in ("log", "residual")
        for statistic in statistics
    ]
    partial_stats = layer.map_pieces(
        compute_partial_stats,
        ", ".join([f"feature {blocks.feature_type}", *schema_fields]),
    )
    grouped = partial_stats.join(layer.model, ["unit", "feature"]).groupBy(
        *model.columns
    )
    return grouped.agg(
        pearson("log").alias("r_log"), pearson("residual").alias("r_residual")
    )
