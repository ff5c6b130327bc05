"""Tests for jobs that take input folders, a stored atlas, markers or deconvolved cell types as input."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cytoweave.__main__ import main
from cytoweave.plans.folder_clustering import run_folder_clustering
from cytoweave.plans.type_patterns import run_type_patterns
from cytoweave.queries import deconvolution_sql
from cytoweave.sources.datasets import load_dataset
from cytoweave.sources.store import load_tables
from tests import dense
from tests.compare import run_sql_to_pandas

LAYOUT_COLUMNS = ["layout_1", "layout_2"]
BEAD_KEY = ["slice_id", "barcode"]


def test_input_folders_are_clustered_independently(spark, large_dir, tmp_path):
    lines = run_sql_to_pandas("FROM slice_lines ORDER BY line_no", large_dir)

    def write_and_cluster(name: str, input_lines: pd.DataFrame) -> pd.DataFrame:
        for (folder, file_name), file_lines in input_lines.groupby(
            ["folder_id", "file_name"]
        ):
            (path := tmp_path / name / str(folder) / file_name).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_text("\n".join(file_lines["line_text"]))
        result = run_folder_clustering(
            spark, str(tmp_path / name), tmp_path / f"{name} output"
        ).toPandas()
        return result.sort_values(["folder", "cell_pos"], ignore_index=True)

    spots = write_and_cluster("all", lines)
    for _, rows in spots.groupby("folder"):
        clusters = rows.groupby("cluster")["barcode"].agg(["size", "min"])
        assert list(
            clusters.sort_values(["size", "min"], ascending=[False, True]).index
        ) == list(range(len(clusters)))
    largest = spots[spots["folder"] == spots["folder"].mode()[0]]
    assert (
        np.isfinite(spots[LAYOUT_COLUMNS]).all(axis=None)
        and len(largest) / largest["cluster"].nunique() >= 15
    )
    assert (
        dense.neighbor_agreement(largest[LAYOUT_COLUMNS].to_numpy(), largest["cluster"])
        >= 0.7
    )
    assert not load_tables(spark, tmp_path / "all output" / "loaded")[
        "quarantine"
    ].isEmpty()
    saved = load_dataset(spark, tmp_path / "all output" / "clustered")
    assert (
        saved.counts.toPandas()["umis"].sum() == spots["n_count"].sum()
        and "scale_factors" in saved.models
    )

    count_lines = lines.query(
        f"folder_id == {largest['folder'].max()} and file_name != 'positions.csv'"
    )
    np.testing.assert_array_equal(
        write_and_cluster("one", count_lines)[["cluster", *LAYOUT_COLUMNS]],
        largest[["cluster", *LAYOUT_COLUMNS]],
    )


def test_cell_type_spatial_patterns_match_dense_reference(spark, data_dir, tmp_path):
    genes = run_type_patterns(spark, data_dir, tmp_path).toPandas()
    classified = load_tables(spark, tmp_path / "decomposition")["beads"].toPandas()
    classified = classified.query(
        "spot_class in ('singlet', 'doublet_certain')"
    ).set_index("barcode")
    profiles = dense.pivot_wide(
        run_sql_to_pandas(deconvolution_sql.TYPE_PROFILES, data_dir),
        "celltype",
        "feature",
        "profile",
    )
    beads = run_sql_to_pandas("FROM beads", data_dir).dropna().set_index("barcode")
    n_expected = 0
    for slice_id, counts in dense.load_slice_matrices(data_dir, "bead").items():
        confident_beads, positions = (
            classified.query(f"slice_id == {slice_id}"),
            beads.query(f"slice_id == {slice_id}")[["x", "y"]],
        )
        bins = np.floor(
            100 * (positions - positions.min()) / (positions.max() - positions.min())
        ).clip(upper=99) @ [100, 1]
        share = (
            confident_beads["first_share"]
            .where(confident_beads["spot_class"] != "singlet", 1.0)
            .to_numpy()[:, None]
        )
        smoothed_profiles = (
            profiles.reindex(columns=counts.columns, fill_value=0.0) + 1e-6
        )
        first, second = (
            smoothed_profiles.loc[confident_beads[type_col]].to_numpy()
            for type_col in ("first_type", "second_type")
        )
        first = share * first
        second = (1 - share) * second
        for celltype in profiles.index:
            is_first, is_second = (
                (confident_beads[[type_col]] == celltype).to_numpy()
                for type_col in ("first_type", "second_type")
            )
            type_counts = (
                counts.loc[confident_beads.index]
                * (is_first * first + is_second * second)
                / (first + second)
            )
            type_counts = type_counts[type_counts.sum(axis=1) > 0]
            residuals, ranking = dense.centred_residuals(type_counts)
            actual = genes[
                (genes["slice_id"] == slice_id) & (genes["celltype"] == celltype)
            ].set_index("feature")
            assert set(actual.index) == set(ranking[:1000])
            if actual.empty:
                continue
            tables = positions.loc[type_counts.index], residuals[actual.index]
            centroids, means = (
                table.groupby(bins).mean().to_numpy() for table in tables
            )
            np.testing.assert_allclose(
                actual["morans_i"], dense.morans_i(centroids, means), atol=1e-8
            )
            np.testing.assert_allclose(
                actual["type_umis"], type_counts[actual.index].sum()
            )
            assert set(zip(actual["n_beads"], actual["n_bins"])) == {
                (len(type_counts), len(centroids))
            }
            n_expected += len(actual)
    assert len(genes) == n_expected > 0 and "doublet_certain" in set(
        classified["spot_class"]
    )
    summed_counts = (
        load_dataset(spark, tmp_path / "parts")
        .counts.groupBy(*BEAD_KEY, "feature")
        .sum("umis")
        .toPandas()["sum(umis)"]
    )
    np.testing.assert_allclose(summed_counts, summed_counts.round())
