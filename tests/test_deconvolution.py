"""Validate mixture fits against a reference EM implementation and synthetic mixtures."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from cytoweave.queries import deconvolution, deconvolution_sql
from cytoweave.sources.store import load_tables
from tests import dense
from tests.compare import run_sql_to_pandas


def expectation_maximisation(
    counts: np.ndarray, profiles: np.ndarray, n_iterations: int
) -> np.ndarray:
    weights = np.ones((len(counts), profiles.shape[1]))
    for _ in range(n_iterations):
        weights *= (
            (counts / (weights @ profiles.T + 1e-300))
            @ profiles
            / (profiles.sum(axis=0) + 1e-300)
        )
    return weights


def log_likelihood(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    return (counts * np.log(means + 1e-300) - means).sum(axis=1)


@pytest.fixture(scope="module")
def slices(data_dir) -> dict:
    """Map each slice to its high-depth bead counts, cell type profiles and platform factors for type-specific features."""
    features = sorted(
        set(run_sql_to_pandas(deconvolution_sql.SPECIFIC_FEATURES, data_dir)["feature"])
    )
    profiles = dense.pivot_wide(
        run_sql_to_pandas(deconvolution_sql.TYPE_PROFILES, data_dir),
        "feature",
        "celltype",
        "profile",
    )
    profiles = profiles.loc[features]
    matrices = dense.load_slice_matrices(data_dir, "bead")
    result = {}
    for slice_id, high_depth_beads in run_sql_to_pandas(
        deconvolution_sql.DECONVOLUTION_BEADS, data_dir
    ).groupby("slice_id"):
        counts = (
            matrices[slice_id]
            .loc[sorted(high_depth_beads["barcode"])]
            .reindex(columns=features, fill_value=0.0)
        )
        weights = expectation_maximisation(
            counts.sum().to_numpy()[None], profiles.to_numpy(), 5000
        )[0]
        result[slice_id] = counts, profiles, counts.sum() / (profiles @ weights)
    return result


@pytest.fixture(scope="module")
def bead_weights(spark, data_dir) -> pd.DataFrame:
    return deconvolution.bead_type_weights(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def doublet_calls(spark, data_dir) -> pd.DataFrame:
    return deconvolution.deconvolve_doublets(spark, data_dir).toPandas()


def test_platform_factors(spark, data_dir, slices, tmp_path):
    actual = (
        deconvolution.platform_factors(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("feature")
    )
    for slice_id, (counts, _, factors) in slices.items():
        rows = actual[actual["slice_id"] == slice_id]
        np.testing.assert_array_equal(rows["observed"], counts.sum())
        np.testing.assert_allclose(rows["factor"], factors, rtol=1e-9)
    np.testing.assert_allclose(
        load_tables(spark, tmp_path)["proportions"]
        .toPandas()
        .groupby("slice_id")["proportion"]
        .sum(),
        1,
    )


def test_bead_weights_maximise_likelihood(data_dir, slices, bead_weights):
    features = sorted(
        set(
            run_sql_to_pandas(deconvolution_sql.SPECIFIC_FEATURES, data_dir).query(
                "for_beads"
            )["feature"]
        )
    )
    for slice_id, (counts, profiles, factors) in slices.items():
        counts = counts[features].to_numpy()
        corrected = profiles.mul(factors, axis=0).loc[features].to_numpy() + 1e-6
        rows = bead_weights[bead_weights["slice_id"] == slice_id].eval(
            "molecules = weight * n_count"
        )
        actual_loglik = log_likelihood(
            counts,
            dense.pivot_wide(rows, "barcode", "celltype", "molecules").to_numpy()
            @ corrected.T,
        )
        reference_loglik = log_likelihood(
            counts, expectation_maximisation(counts, corrected, 400) @ corrected.T
        )
        assert (actual_loglik >= reference_loglik - 0.002).all()
        assert (rows["weight"] >= 0).all()
        np.testing.assert_allclose(rows.groupby("barcode")["share"].sum(), 1)


def test_doublet_calls_agree_with_full_mixture_fits(doublet_calls, bead_weights):
    beads = doublet_calls.set_index(["slice_id", "barcode"]).sort_index()
    dominant_types = dense.pivot_wide(
        bead_weights, ["slice_id", "barcode"], "celltype", "weight"
    ).idxmax(axis=1)
    assert 0.5 <= (beads["spot_class"] == "singlet").mean() <= 0.99
    assert (beads["first_type"] == dominant_types).mean() >= 0.85
    assert (beads["first_type"] != beads["second_type"]).all() and beads[
        "first_share"
    ].between(0.5, 1).all()


def test_type_labels_use_median_bead_position(spark, data_dir, doublet_calls):
    calls_with_positions = doublet_calls.merge(
        run_sql_to_pandas("FROM beads", data_dir)
    )
    group_keys = ["slice_id", "group_by", "celltype"]
    unpivoted = calls_with_positions.melt(
        ["slice_id", "x", "y"], ["first_type", "second_type"], "group_by", "celltype"
    )
    expected = unpivoted.groupby(group_keys).agg(
        n_beads=("x", "size"), label_x=("x", "median"), label_y=("y", "median")
    )
    actual = deconvolution.doublet_type_labels(spark, data_dir).toPandas()
    pd.testing.assert_frame_equal(actual.set_index(group_keys).sort_index(), expected)


def test_split_counts_sum_to_bead_counts(spark, data_dir, slices):
    split = deconvolution.split_doublet_counts(spark, data_dir).toPandas()
    assert set(
        split.dropna().groupby(["slice_id", "barcode"])["celltype"].nunique()
    ) == {1, 2}
    assert (
        split["celltype"].notna()
        == split["spot_class"].isin(["singlet", "doublet_certain"])
    ).all()
    for slice_id, (counts, _, _) in slices.items():
        summed = split[split["slice_id"] == slice_id].pivot_table(
            "expected_umis", "barcode", "feature", "sum"
        )
        np.testing.assert_allclose(summed.reindex_like(counts).fillna(0.0), counts)


def test_recovers_cell_types_from_synthetic_holdout_doublets(spark, data_dir, tmp_path):
    beads = deconvolution.deconvolution_holdout_check(
        spark, data_dir, tmp_path
    ).toPandas()
    cells = run_sql_to_pandas(
        "SELECT cell_id, donor FROM atlas_cells WHERE donor || celltype IS NOT NULL ORDER BY 1",
        data_dir,
    )
    cells = cells.join(
        dense.load_atlas_matrix(data_dir).sum(axis=1).rename("total"),
        "cell_id",
        "inner",
    )
    folds = cells["donor"].factorize(sort=True)[0] % 2
    pairs = cells.groupby([folds, cells.groupby(folds).cumcount() // 2]).agg(
        {"cell_id": "min", "total": "sum"}
    )
    expected = {
        (cell_id, fold, total)
        for (fold, _), cell_id, total in pairs.itertuples()
        if total >= 100
    }
    assert set(zip(beads["cell_id"], beads["fold"], beads["n_count"])) == expected

    true_types = [
        {row.celltype, row.partner_type} - {None} for row in beads.itertuples()
    ]
    predicted_types = list(zip(beads["first_type"], beads["second_type"]))
    assert (
        np.mean([pair[0] in truth for truth, pair in zip(true_types, predicted_types)])
        >= 0.9
    )
    assert (
        np.mean(
            [
                set(pair) == truth
                for truth, pair in zip(true_types, predicted_types)
                if len(truth) == 2
            ]
        )
        >= 0.75
    )
    assert load_tables(spark, tmp_path)["confusion"].toPandas()["n_beads"].sum() == len(
        beads
    )
