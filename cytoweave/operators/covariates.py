"""Regress technical covariates, such as depth, out of every feature's values and scale the residuals.

The covariates are whitened first. Each feature's fit then needs only a few sums over its non-zero values, so the
matrix is never densified.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.functions.expression import standardised
from cytoweave.functions.statistics import sparse_variance
from cytoweave.runtime import Lookup

MIN_RESIDUAL_SD = 1e-6
COLLINEARITY_TOLERANCE = 1e-12


def with_covariate_scores(cells: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Add ``scores``: one uncorrelated linear combination per covariate, each with mean 0 and sample variance 1.

    If covariates are constant or collinear, the redundant scores are 0.
    """
    columns = [F.col(name).cast("double") for name in covariates]
    covariances = [
        F.coalesce(F.covar_samp(*pair), F.lit(0.0))
        for pair in product(columns, repeat=2)
    ]
    means, flat_cov = cells.agg(
        F.array(*map(F.avg, columns)), F.array(*covariances)
    ).first()
    means, cov_matrix = np.nan_to_num(np.array(means, float)), np.reshape(
        flat_cov, (len(columns), -1)
    )
    sds = np.sqrt(np.diag(cov_matrix))
    sds = np.where(sds > COLLINEARITY_TOLERANCE * np.abs(means), sds, np.inf)
    variances, eigenvectors = np.linalg.eigh(cov_matrix / np.outer(sds, sds))
    weights = (
        eigenvectors
        / sds[:, None]
        / np.sqrt(np.where(variances > COLLINEARITY_TOLERANCE, variances, np.inf))
    )
    centred = [column - mean for column, mean in zip(columns, means.tolist())]
    scores = (
        sum(column * weight for column, weight in zip(centred, loadings))
        for loadings in weights.T.tolist()
    )
    return cells.withColumn("scores", F.array(*scores))


def fit_feature_regressions(
    values: DataFrame, feature_key: str, n_cells: int, n_scores: int
) -> DataFrame:
    """Fit each feature on the scores by least squares, returning its ``mean``, ``slopes`` and residual ``sd``.

    `values` holds the non-zero ``value`` entries of `n_cells` cells, each joined with its cell's ``scores``.
    """
    value, n = F.col("value"), F.lit(n_cells)
    slopes = [
        F.try_divide(F.sum(value * F.col("scores")[i]), n - 1) for i in range(n_scores)
    ]
    slopes = [F.coalesce(slope, F.lit(0.0)) for slope in slopes]
    sd = F.sqrt(
        F.greatest(
            sparse_variance(value, n) - sum(slope * slope for slope in slopes),
            F.lit(0.0),
        )
    )
    return values.groupBy(feature_key).agg(
        F.try_divide(F.sum(value), n).alias("mean"),
        F.array(*slopes).alias("slopes"),
        F.when(sd >= MIN_RESIDUAL_SD, sd).otherwise(0.0).alias("sd"),
    )


def with_scaled_residuals(
    values: DataFrame, models: DataFrame, feature_key: str, n_scores: int
) -> DataFrame:
    """Add ``fitted`` and the clipped ``scaled`` residual to rows with ``scores`` and ``value`` (null counts as 0)."""
    fitted = sum(
        (F.col("slopes")[i] * F.col("scores")[i] for i in range(n_scores)),
        F.col("mean"),
    )
    scaled = standardised(F.coalesce("value", F.lit(0.0)), fitted, F.col("sd"))
    return (
        Lookup(models, [feature_key])
        .attach(values)
        .withColumns({"fitted": fitted, "scaled": scaled})
    )
