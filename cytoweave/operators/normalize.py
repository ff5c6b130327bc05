"""Log-normalisation, per-feature moments and scaling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import Columns
from cytoweave.dataset import DATA, Dataset
from cytoweave.functions.expression import (
    SCALE_CAP,
    SCALE_FACTOR,
    log_level,
    standardised,
)
from cytoweave.functions.statistics import sparse_variance
from cytoweave.operators.blocks import CellBlocks
from cytoweave.runtime import Lookup


def get_counts_with_totals(dataset: Dataset) -> DataFrame:
    """Return the counts with each cell's ``total``, which is aggregated during the scan and so needs no sort."""
    cell_key = list(dataset.cell_key)
    return dataset.counts.join(
        dataset.count_rows.groupBy(*cell_key).agg(F.sum("umis").alias("total")),
        cell_key,
    )


def with_log_values(dataset: Dataset, scale_factor: float = SCALE_FACTOR) -> DataFrame:
    """Return the counts with ``value`` = ln(1 + scale_factor * count / cell total). Zeros remain implicit."""
    value = log_level(F.col("umis"), F.col("total"), scale_factor)
    return get_counts_with_totals(dataset).withColumn("value", value).drop("total")


def with_log_normalized_layer(
    dataset: Dataset, scale_factor: float = SCALE_FACTOR
) -> Dataset:
    """Add the log-normalised layer ``data``."""
    return dataset.with_layer(DATA, with_log_values(dataset, scale_factor).drop("umis"))


def compute_feature_moments(
    layer: DataFrame, feature_key: str, n_cells: int, prefixes: dict[str, str]
) -> DataFrame:
    """Compute ``n_detected``, mean and sample variance per stored feature over `n_cells` cells.

    The mean and variance include implicit zeros. `prefixes` maps each value column to the prefix of its two result
    columns, ``mean`` and ``variance``.
    """
    moments: list[Column] = [F.count("*").alias("n_detected")]
    for column, prefix in prefixes.items():
        moments.append(
            F.try_divide(F.sum(column), F.lit(n_cells)).alias(f"{prefix}mean")
        )
        moments.append(
            sparse_variance(F.col(column), F.lit(n_cells)).alias(f"{prefix}variance")
        )
    return layer.groupBy(feature_key).agg(*moments)


def fit_scaling_model(layer: DataFrame, feature_key: str, n_cells: int) -> DataFrame:
    """Compute each feature's ``mean`` and ``sd`` of ``value``. Only these are kept, as a scaled matrix is dense."""
    moments = compute_feature_moments(layer, feature_key, n_cells, {"value": ""})
    return moments.select(
        feature_key, "mean", F.coalesce(F.sqrt("variance"), F.lit(0.0)).alias("sd")
    )


def fit_block_scaling_model(blocks: CellBlocks) -> DataFrame:
    """Fit a scaling model to each ``unit``'s log-normalised counts from per-block sums; see `fit_scaling_model`."""

    def log_normalize(block: Columns) -> np.ndarray:
        return np.log1p(block.umis / block.depths[block.rows] * SCALE_FACTOR)

    sums = blocks.units.attach(
        blocks.feature_sums(
            total=log_normalize, squares=lambda block: log_normalize(block) ** 2
        )
    )
    mean = F.col("total") / F.col("unit_cells")
    sum_sq_deviations = F.col("squares") - mean * F.col("total")
    # For a constant feature, any non-zero sum of squared deviations is rounding error.
    sd = F.when(
        sum_sq_deviations > 1e-12 * F.col("squares"),
        F.sqrt(sum_sq_deviations / (F.col("unit_cells") - 1)),
    ).otherwise(0.0)
    return sums.select("unit", "feature", mean.alias("mean"), sd.alias("sd"))


def with_scaled_values(
    values: DataFrame, model: DataFrame, feature_key: str
) -> DataFrame:
    """Add the capped z-scores ``scaled``, for ``value`` (null treated as 0), and ``scaled_zero``, for implicit zeros."""
    mean, sd = F.col("mean"), F.col("sd")
    return (
        Lookup(model.select(feature_key, "mean", "sd"), [feature_key])
        .attach(values)
        .withColumn("scaled", standardised(F.coalesce("value", F.lit(0.0)), mean, sd))
        .withColumn("scaled_zero", standardised(F.lit(0.0), mean, sd))
        .drop("mean", "sd")
    )


def scaled_block(counts: np.ndarray, depths: np.ndarray, model: Columns) -> np.ndarray:
    """Log-normalise a dense cell-by-feature block and return its capped z-scores under a `fit_scaling_model` model."""
    values = np.zeros_like(counts)
    cells, features = np.nonzero(counts)
    values[cells, features] = np.log1p(
        counts[cells, features] / depths[cells] * SCALE_FACTOR
    )
    values -= model.mean
    values /= np.where(model.sd > 0, model.sd, np.inf)
    return np.minimum(values, SCALE_CAP, out=values)
