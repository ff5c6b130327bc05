"""Compare expression and anchor reports with dense NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from cytoweave.operators.covariates import (
    fit_feature_regressions,
    with_scaled_residuals,
    with_covariate_scores,
)
from cytoweave.queries import corrected, expression, residuals, tissue
from cytoweave.queries.common_sql import DROPLET_COUNTS
from cytoweave.queries.expression_sql import LOG_NORMALIZED
from cytoweave.queries.quality_sql import CELL_METRICS
from cytoweave.queries.tissue_sql import TOP_SPATIAL_GENES
from cytoweave.sources.datasets import load_dataset
from tests import dense
from tests.compare import run_sql_to_pandas


def iter_slices(report, data_dir, kind):
    rows = report.toPandas()
    for slice_id, counts in dense.load_slice_matrices(data_dir, kind).items():
        positions = run_sql_to_pandas(
            f"SELECT barcode, x, y FROM {kind}s WHERE slice_id = {slice_id}", data_dir
        )
        yield rows[rows["slice_id"] == slice_id], counts, positions.set_index(
            "barcode"
        ).dropna().sort_index()


def binned_residuals(counts, positions):
    """Return the centroid and the mean residuals of the 1,000 most variable features for each non-empty grid bin."""
    values, ranking = dense.centred_residuals(counts)
    bins = np.floor(
        100 * (positions - positions.min()) / (positions.max() - positions.min())
    ).clip(upper=99)
    means = (
        positions.join(values[ranking[:1000].sort_values()], how="inner")
        .groupby([bins["x"], bins["y"]])
        .mean()
    )
    return means[["x", "y"]].to_numpy(), means.drop(columns=["x", "y"])


def test_variable_features(spark, tiny_dir):
    counts = dense.pivot_wide(
        run_sql_to_pandas(f"WITH {DROPLET_COUNTS} FROM counts", tiny_dir),
        "cell_id",
        "gene_idx",
        "umis",
    )
    counts = counts.reindex(
        run_sql_to_pandas("FROM droplets", tiny_dir)["cell_id"], fill_value=0.0
    )
    x = np.log10(counts.mean())
    y = np.log10(counts.var())

    def predict_loess(x0):
        bandwidth = np.sort(np.abs(x - x0))[math.ceil(0.3 * len(x) - 1e-9) - 1]
        weights = np.sqrt(
            (1 - np.abs((x - x0) / (bandwidth or 1e-9)) ** 3).clip(lower=0) ** 3
        ).to_numpy()
        return np.linalg.lstsq(np.vander(x - x0, 3) * weights[:, None], y * weights)[0][
            -1
        ]

    expected = 10 ** x.map({x0: predict_loess(x0) for x0 in set(x)})
    scores = (
        ((counts - counts.mean()) / np.sqrt(expected)).clip(upper=np.sqrt(len(counts)))
        ** 2
    ).sum()
    actual = (
        expression.variable_features(spark, tiny_dir)
        .toPandas()
        .set_index("gene_idx")
        .loc[counts.columns]
    )
    np.testing.assert_allclose(actual["expected_variance"], expected)
    np.testing.assert_allclose(actual["score"], scores / (len(counts) - 1))


def test_corrected_counts(spark, data_dir):
    for rows, counts, _ in iter_slices(
        residuals.corrected_counts(spark, data_dir), data_dir, "spot"
    ):
        expected = dense.corrected_counts(counts)
        actual = (
            dense.pivot_wide(rows, "barcode", "feature", "corrected")
            .reindex_like(expected)
            .fillna(0)
        )
        np.testing.assert_array_equal(actual, expected)


def test_depth_bias(spark, data_dir):
    for rows, counts, _ in iter_slices(
        residuals.depth_bias_check(spark, data_dir), data_dir, "spot"
    ):
        rows = rows.sort_values("feature")
        depth = counts.sum(axis=1)
        values = dense.centred_residuals(counts)[0]
        log_normalized = np.log1p(1e4 * counts[values.columns].div(depth, axis=0))
        np.testing.assert_allclose(
            rows["r_log"], log_normalized.corrwith(depth), atol=1e-9
        )
        np.testing.assert_allclose(
            rows["r_residual"], values.corrwith(depth), atol=1e-9
        )


def test_union_variable_features(spark, data_dir):
    rankings = [
        dense.centred_residuals(counts)[1][:3000]
        for counts in dense.load_slice_matrices(data_dir, "spot").values()
    ]
    actual = (
        residuals.union_variable_features(spark, data_dir)
        .toPandas()
        .sort_values("merged_rank")
    )
    assert list(actual["feature"]) == list(dict.fromkeys(np.concatenate(rankings)))
    assert list(actual["n_lists"]) == [
        sum(feature in ranking for ranking in rankings) for feature in actual["feature"]
    ]


def test_binned_autocorrelation(spark, data_dir):
    for rows, counts, positions in iter_slices(
        tissue.morans_i_binned(spark, data_dir), data_dir, "bead"
    ):
        centroids, means = binned_residuals(counts, positions)
        np.testing.assert_allclose(
            rows.sort_values("feature")["morans_i"],
            dense.morans_i(centroids, means.to_numpy()),
        )


def test_corrected_spot_map(spark, data_dir, tmp_path):
    spatial_ranks = run_sql_to_pandas(TOP_SPATIAL_GENES, data_dir).set_index(
        ["slice_id", "feature"]
    )["rank"]
    for rows, counts, positions in iter_slices(
        corrected.corrected_spot_map(spark, data_dir, tmp_path), data_dir, "spot"
    ):
        ranks = spatial_ranks[rows["slice_id"].max()]
        assert dict(rows.groupby("feature")["spatial_rank"].max().dropna()) == dict(
            ranks
        )
        expected = dense.corrected_counts(counts).loc[
            counts.index.intersection(positions.index)
        ]
        expected = expected.reindex(
            columns=sorted({"Qelm", "Zuvr", "Vyxo1", *ranks.index}), fill_value=0
        )
        np.testing.assert_array_equal(
            dense.pivot_wide(rows, "barcode", "feature", "corrected"), expected
        )
        np.testing.assert_allclose(rows["value"], np.log1p(rows["corrected"]))
    assert set(load_dataset(spark, tmp_path).assay("corrected").layers) == {
        "counts",
        "data",
    }


def test_corrected_bead_map(spark, data_dir):
    for rows, counts, positions in iter_slices(
        corrected.corrected_bead_map(spark, data_dir), data_dir, "bead"
    ):
        centroids, means = binned_residuals(counts, positions)
        weights = dense.spatial_weights(centroids)
        centred = means - means.mean()
        n = len(means)
        s1 = ((weights + weights.T) ** 2).sum() / 2
        s2 = ((1 + weights.sum(axis=0)) ** 2).sum()
        kurtosis = n * (centred**4).sum() / (centred**2).sum() ** 2
        numerator = n * (
            (n * n - 3 * n + 3) * s1 - n * s2 + 3 * n * n
        ) - kurtosis * n * ((n - 1) * s1 - 2 * s2 + 6 * n)
        variance = numerator / ((n - 1) * (n - 2) * (n - 3) * n * n) - (n - 1) ** -2
        z = (dense.morans_i(centroids, means.to_numpy()) + 1 / (n - 1)) / np.sqrt(
            variance
        )
        top_features = list(z.abs().nlargest(6).index)
        assert list(rows.groupby("spatial_rank")["feature"].max()) == top_features

        values = np.log1p(
            dense.corrected_counts(counts).loc[
                counts.index.intersection(positions.index), sorted(top_features)
            ]
        )
        capped = values.clip(upper=values[values > 0].quantile(0.95), axis=1)
        np.testing.assert_allclose(
            dense.pivot_wide(rows, "barcode", "feature", "capped"), capped
        )


def test_regression_on_depth_and_mitochondrial_percentage(spark, awkward_dir):
    values = dense.pivot_wide(
        run_sql_to_pandas(LOG_NORMALIZED, awkward_dir), "cell_id", "gene_idx", "value"
    )
    cells = (
        run_sql_to_pandas(CELL_METRICS, awkward_dir)
        .set_index("cell_id")
        .loc[values.index]
    )
    design = cells.assign(constant=1.0)[
        ["constant", "n_count", "percent_mt"]
    ].to_numpy()
    fitted = design @ np.linalg.lstsq(design, values)[0]
    scaled = ((values - fitted) / (values - fitted).std()).clip(upper=10).to_numpy()
    actual = (
        expression.regress_out_covariates(spark, awkward_dir)
        .toPandas()
        .sort_values(["cell_id", "gene_idx"])
    )
    np.testing.assert_allclose(
        actual[["fitted", "scaled"]].T,
        [fitted[values > 0], scaled[values > 0]],
        atol=1e-9,
    )


@pytest.mark.parametrize("n_cells", [1, 4])
def test_regression_on_collinear_and_constant_covariates(spark, n_cells):
    cells = spark.range(n_cells).selectExpr(
        "id AS cell_id", "0.1 * id + 7 AS along", "0.3D AS constant"
    )
    values = with_covariate_scores(cells, cells.columns).selectExpr(
        "*",
        "stack(2, 'on the line', 2.5D * cell_id + 1, 'bent', abs(cell_id - 1.5D)) AS (feature, value)",
    )
    actual = with_scaled_residuals(
        values, fit_feature_regressions(values, "feature", n_cells, 3), "feature", 3
    )
    actual = actual.orderBy("feature", "cell_id").toPandas()
    nonlinear_residuals = np.sqrt(0.75) * np.array([1, -1, -1, 1])
    expected = (
        [[1.5, 1], [0, 0]]
        if n_cells == 1
        else [[1, 1, 1, 1, 1, 3.5, 6, 8.5], [*nonlinear_residuals, 0, 0, 0, 0]]
    )
    np.testing.assert_allclose(actual[["fitted", "scaled"]].T, expected, atol=1e-9)
