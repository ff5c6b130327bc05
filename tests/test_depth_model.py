"""Tests for the regularised sequencing-depth model and the sample it is fitted on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.depth_model import fit_regularised_model, build_residual_layer
from cytoweave.operators.ordering import sample_deterministically
from cytoweave.queries import residuals, tissue_sql
from cytoweave.sources.store import load_tables
from cytoweave.sources.tables import read_spots
from tests import dense
from tests.compare import assert_same_rows, run_sql_to_pandas
from tests.inputs import make_dataset


def test_fitted_models_match_slice_statistics(spark, data_dir):
    models = residuals.depth_model_fit(spark, data_dir).toPandas()
    for slice_id, counts in dense.load_slice_matrices(data_dir, "spot").items():
        model = models[models["slice_id"] == slice_id].set_index("feature").sort_index()
        depth = counts.sum(axis=1)
        counts = counts.loc[:, (counts > 0).sum() >= 5]
        assert list(model.index) == list(counts.columns)
        np.testing.assert_array_equal(model["n_detected"], (counts > 0).sum())
        np.testing.assert_allclose(
            model["gmean"], np.expm1(np.log1p(counts).mean()), rtol=1e-9
        )
        assert (model["dispersion"] >= 0).all()
        assert (model.groupby("gmean")[["intercept", "dispersion"]].nunique() == 1).all(
            axis=None
        )

        mu = np.outer(depth, np.exp(model["intercept"]))
        limit = np.sqrt(len(counts))
        variance = (
            ((counts - mu) / np.sqrt(mu + model["dispersion"].to_numpy() * mu**2))
            .clip(-limit, limit)
            .var()
        )
        np.testing.assert_allclose(model["residual_variance"], variance)
        assert 0.3 < variance.median() < 2
        assert (mu.sum(axis=0) / counts.sum()).between(0.5, 2).mean() >= 0.75


def test_saved_model_can_be_reapplied(spark, tiny_dir, tmp_path):
    residuals.depth_model_fit(spark, tiny_dir, tmp_path)
    model = load_tables(spark, tmp_path)["model"]
    residual_layer = build_residual_layer(
        pack_cells(read_spots(spark, tiny_dir), "slice_id"), model
    )
    assert_same_rows(residual_layer.model, model)


def test_sampled_fit_recovers_simulated_dispersion_and_ranks_markers_first(spark):
    rng = np.random.default_rng(0)
    means = np.outer(np.exp(rng.uniform(-1, 1, 1500)), np.exp(rng.uniform(-2, 2, 300)))
    means[:300, :10] *= 12
    blocks = pack_cells(
        make_dataset(spark, rng.poisson(means * rng.gamma(5, 1 / 5, means.shape)))
    )
    model = (
        build_residual_layer(blocks, fit_regularised_model(blocks, n_sample=600))
        .model.toPandas()
        .sort_values("feature")
    )
    assert model["dispersion"][10:].median() == pytest.approx(0.2, abs=0.08)
    assert model["residual_variance"][10:].median() == pytest.approx(1, abs=0.1)
    assert set(model["rank"][:10]) == set(range(1, 11))


def test_bead_sample_matches_slice_distribution(spark, data_dir):
    beads = run_sql_to_pandas(tissue_sql.BEAD_DEPTHS, data_dir).query("n_count > 0")
    sample = (
        residuals.model_fit_sample(spark, data_dir)
        .toPandas()
        .merge(beads, validate="1:1")
    )
    for slice_id, eligible in beads.groupby("slice_id"):
        slice_sample = sample[sample["slice_id"] == slice_id]
        assert len(slice_sample) == min(3000, len(eligible))
        for column in ("n_count", "x", "y"):
            for threshold in eligible[column].quantile(np.linspace(0, 1, 21)):
                assert (
                    abs(
                        (slice_sample[column] <= threshold).mean()
                        - (eligible[column] <= threshold).mean()
                    )
                    <= 0.05
                )


def test_sample_is_independent_of_partitioning_and_other_groups(spark):
    input_df = spark.range(20_000).withColumn("group", (F.col("id") >= 30).cast("int"))

    def collect_sampled_ids(df) -> list[int]:
        return sorted(
            row.id
            for row in sample_deterministically(df, ["group"], ["id"], 500).collect()
        )

    sampled_ids = collect_sampled_ids(input_df)
    assert sampled_ids[:30] == list(range(30)) and len(sampled_ids) == 530
    assert sampled_ids[30:] == collect_sampled_ids(
        input_df.filter("group = 1").repartition(3)
    )
    assert np.mean(sampled_ids[30:]) == pytest.approx(10_000, rel=0.1)
