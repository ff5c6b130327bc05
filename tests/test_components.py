"""Compare PCA results with a full eigendecomposition of the dense matrix."""

import numpy as np
import pandas as pd
import pytest

from cytoweave.operators import dense_layer, pca
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.depth_model import compute_analytic_residuals
from cytoweave.operators.eigen import solve_eigenpairs_iteratively, leading_eigenpairs
from cytoweave.plans.reduction import reduce_jointly
from cytoweave.queries import expression, expression_sql, residuals
from tests import dense
from tests.compare import run_sql_to_pandas
from tests.inputs import make_dataset


@pytest.fixture(scope="module")
def scaled(data_dir) -> pd.DataFrame:
    """Return the scaled expression of the variable genes for all blood cells."""
    genes = (
        run_sql_to_pandas(expression_sql.VARIABLE_GENES, data_dir)
        .query("is_variable")["gene_idx"]
        .sort_values()
    )
    values = dense.pivot_wide(
        run_sql_to_pandas(expression_sql.LOG_NORMALIZED, data_dir),
        "cell_id",
        "gene_idx",
        "value",
    )[genes]
    values = values.reindex(
        run_sql_to_pandas("SELECT cell_id FROM droplets ORDER BY 1", data_dir)[
            "cell_id"
        ],
        fill_value=0.0,
    )
    return ((values - values.mean()) / values.std()).clip(upper=10)


@pytest.fixture(scope="module")
def decomposed(scaled) -> tuple[pd.DataFrame, np.ndarray]:
    loadings, eigenvalues = dense.pca_loadings(scaled.to_numpy(), 50)
    return pd.DataFrame(loadings, scaled.columns, range(1, 51)), eigenvalues


def select_extreme_cells(scores: pd.Series, sign: int) -> list:
    return list(
        (-sign * scores.round(6))
        .sort_values(kind="stable")
        .index[: min(250, len(scores) // 2)]
    )


def select_top_features(loading: pd.Series, sign: int, n: int) -> list:
    return list((-sign * loading.round(9)).sort_values(kind="stable").index[:n])


def test_scores(spark, data_dir, scaled, decomposed):
    scores = dense.pivot_wide(
        expression.pca_scores(spark, data_dir).toPandas(), "cell_id", "dim", "score"
    )
    np.testing.assert_allclose(scores, scaled @ decomposed[0], atol=1e-7)


def test_explained_variance(spark, data_dir, scaled, decomposed):
    actual = expression.pca_elbow(spark, data_dir).toPandas().sort_values("dim")
    variance_ratios = decomposed[1] / (scaled**2).to_numpy().sum()
    np.testing.assert_allclose(
        actual["stdev"], np.sqrt(decomposed[1] / (len(scaled) - 1))
    )
    np.testing.assert_allclose(
        actual[["variance_share", "cumulative_share"]].T,
        [variance_ratios, variance_ratios.cumsum()],
    )


def test_top_loadings(spark, data_dir, decomposed):
    top = expression.pca_top_loadings(spark, data_dir).toPandas().sort_values("rank")
    assert len(top) == 20
    for (dim, side), rows in top.groupby(["dim", "side"]):
        assert list(rows["gene_idx"]) == select_top_features(
            decomposed[0][dim], 1 if side == "positive" else -1, 5
        )
        np.testing.assert_allclose(
            rows["loading"], decomposed[0][dim][rows["gene_idx"]]
        )


def test_top_absolute_loadings(spark, data_dir, decomposed):
    largest = (
        expression.pca_loading_sizes(spark, data_dir).toPandas().sort_values("rank")
    )
    actual = {dim: list(rows["gene_idx"]) for dim, rows in largest.groupby("dim")}
    assert actual == {
        dim: select_top_features(decomposed[0][dim].abs(), 1, 30) for dim in (1, 2)
    }


def test_extreme_cells(spark, data_dir, scaled, decomposed):
    actual = (
        expression.pca_extreme_cells(spark, data_dir)
        .toPandas()
        .sort_values("rank")
        .groupby(["dim", "side"])
    )
    assert actual.ngroups == 20
    for (dim, side), rows in actual:
        assert list(rows["cell_id"]) == select_extreme_cells(
            scaled @ decomposed[0][dim], 1 if side == "high" else -1
        )


def test_heatmap(spark, data_dir, scaled, decomposed):
    heatmaps = expression.component_heatmap(spark, data_dir).toPandas().groupby("dim")
    assert heatmaps.ngroups == 10
    for dim, rows in heatmaps:
        loading = decomposed[0][dim]
        cells = sorted(
            {
                *select_extreme_cells(scaled @ loading, 1),
                *select_extreme_cells(scaled @ loading, -1),
            }
        )
        genes = sorted(
            select_top_features(loading, 1, 15) + select_top_features(loading, -1, 15)
        )
        pd.testing.assert_frame_equal(
            dense.pivot_wide(rows, "cell_id", "gene_idx", "scaled"),
            scaled.loc[cells, genes],
        )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_pca_is_fitted_per_slice(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scores = residuals.spot_residual_pca(spark, folder).toPandas()
    for slice_id, counts in dense.load_slice_matrices(folder, "spot").items():
        actual = dense.pivot_wide(
            scores[scores["slice_id"] == slice_id], "barcode", "dim", "score"
        )
        values, ranking = dense.centred_residuals(counts)
        values = values[sorted(ranking[:3000])].to_numpy()
        if values.size == 0:
            assert actual.empty
        else:
            np.testing.assert_allclose(
                actual, values @ dense.pca_loadings(values, 30)[0], atol=1e-7
            )


def test_bead_projection_onto_atlas(spark, data_dir):
    atlas, ranking = dense.centred_residuals(dense.load_atlas_matrix(data_dir))
    beads = {
        key: dense.centred_residuals(counts)[0]
        for key, counts in dense.load_slice_matrices(data_dir, "bead").items()
    }
    shared_features = sorted(
        set(ranking[:3000])
        & set().union(*(values.columns for values in beads.values()))
    )
    loadings, _ = dense.pca_loadings(atlas[shared_features].to_numpy(), 30)

    scores = residuals.project_beads_on_atlas(spark, data_dir).toPandas()
    for slice_id, values in beads.items():
        vectors = (
            values.reindex(columns=shared_features, fill_value=0.0).to_numpy()
            @ loadings
        )
        actual = dense.pivot_wide(
            scores[scores["slice_id"] == slice_id], "barcode", "dim", "score"
        )
        np.testing.assert_allclose(
            actual, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), atol=1e-8
        )


def test_pca_with_mixed_unit_sizes(spark, monkeypatch):
    """Lower the thresholds so a few hundred cells use the large-unit code paths: strip-wise sums and a model join."""
    monkeypatch.setattr(pca, "SMALL_UNIT_CELLS", 60)
    monkeypatch.setattr(pca, "MAX_DIRECT_PARTIALS", 2)
    monkeypatch.setattr(dense_layer, "MAX_BROADCAST_MODEL_ROWS", 0)
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.gamma(1.0, size=(340, 300)))
    units = np.repeat([4, 9], [300, 40])
    layer = compute_analytic_residuals(
        pack_cells(make_dataset(spark, counts, part=units), "part", block_cells=32)
    )
    expected_residuals = [
        dense.centred_residuals(pd.DataFrame(counts[units == unit]))[0].to_numpy()
        for unit in (4, 9)
    ]

    def collect_scores(loadings) -> np.ndarray:
        return np.vstack(
            pca.compute_component_scores(layer, loadings)
            .toPandas()
            .sort_values("cell_id")["vec"]
        )

    per_unit_scores = np.vstack(
        [values @ dense.pca_loadings(values, 5)[0] for values in expected_residuals]
    )
    np.testing.assert_allclose(
        collect_scores(pca.fit_components(layer, 5).loadings),
        per_unit_scores,
        atol=1e-8,
    )

    joint = pca.fit_joint_components(layer, [f"f{n:03d}" for n in range(300)], 5)
    stacked = np.vstack(expected_residuals)
    np.testing.assert_allclose(
        collect_scores(joint.loadings.drop("unit")),
        stacked @ dense.pca_loadings(stacked, 5)[0],
        atol=1e-8,
    )


def test_joint_pca_uses_full_union_of_variable_genes(spark):
    counts = np.random.default_rng(3).poisson(1.5, size=(80, 3600))
    layer = compute_analytic_residuals(
        pack_cells(make_dataset(spark, counts, part=np.arange(80) // 40), "part")
    )
    unit_residuals, rankings = zip(
        *(dense.centred_residuals(pd.DataFrame(half)) for half in np.split(counts, 2))
    )
    union = sorted({*rankings[0][:3000], *rankings[1][:3000]})
    stacked = pd.concat(unit_residuals)[union].to_numpy()

    joint = reduce_jointly(layer, n_dims=4)
    assert len(union) > 3300
    assert (
        sorted(
            int(row.feature[1:])
            for row in joint.components.loadings.collect()
            if any(row.loading)
        )
        == union
    )
    scores = np.vstack(joint.points.toPandas()["vec"])
    np.testing.assert_allclose(
        (scores**2).sum(axis=0),
        np.linalg.eigvalsh(stacked @ stacked.T)[:-5:-1],
        rtol=1e-8,
    )


def by_products(matrix, count):
    return solve_eigenpairs_iteratively(matrix.dot, len(matrix), count)


@pytest.mark.parametrize("solve", [leading_eigenpairs, by_products])
@pytest.mark.parametrize(
    "leading", [np.linspace(9, 2, 12), np.full(12, 5.0), [3.0, 2.0], []], ids=str
)
def test_eigenpairs_of_large_matrix_with_repeated_eigenvalues_or_low_rank(
    leading, solve
):
    rng = np.random.default_rng(2)
    trailing = rng.random(1100 - len(leading)) * (len(leading) > 2)
    basis = np.linalg.qr(rng.normal(size=(1100, 1100)))[0]
    spectrum = np.append(leading, trailing)
    matrix = basis * spectrum @ basis.T
    values, vectors = solve(matrix, 15)
    np.testing.assert_allclose(values, np.sort(spectrum)[::-1][:15], atol=1e-10)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(15), atol=1e-9)
