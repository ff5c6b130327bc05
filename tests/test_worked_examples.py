"""Test batch and streaming queries on a small synthetic dataset against hand-computed values."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.queries import deconvolution, loading, quality, streams
from cytoweave.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3, 23, 59, tzinfo=UTC)
TUESDAY = datetime(2025, 3, 4, tzinfo=UTC)

TABLES = {
    "genes": [
        (0, "g0", "ACTB"),
        (1, "g1", "MT-CO1"),
        (2, "g2", "CD3E"),
        (3, "g3", "LYZ"),
    ],
    "droplets": [
        (1, 7, "AAA", 0),
        (2, 7, "CCC", 0),
        (3, 7, "GGG", 1),
        (4, 7, "TTT", None),
    ],
    # Cells 1-4 have 10, 20, 30 and 0 UMIs; cells 1-3 are 0%, 25% and 10% mitochondrial. Cell 99 is not in droplets.
    "droplet_counts": [
        *[(7, 1, 0, 6, MONDAY), (7, 1, 0, 4, TUESDAY), (7, 1, 2, None, MONDAY)],
        *[(7, 2, 0, 15, MONDAY), (7, 2, 1, 5, MONDAY)],
        *[(7, 3, 0, 12, MONDAY), (7, 3, 1, 3, MONDAY), (7, 3, 3, 15, None)],
        *[(7, 4, 2, 0, TUESDAY), (7, 99, 0, 8, TUESDAY)],
    ],
    "cell_notes": [
        *[
            (1, 1, "review", "old", MONDAY),
            (2, 1, "review", "new", TUESDAY),
            (2, 1, "review", "new", TUESDAY),
        ],
        *[
            (3, 2, "review", None, TUESDAY),
            (4, 2, "review", "late", MONDAY),
            (5, 1, "review", "late", MONDAY),
        ],
        *[
            (6, 99, "review", "unlisted", TUESDAY),
            (7, 1, "Review", "other field", MONDAY),
        ],
    ],
    "beads": [
        (1, "A", 0.0, 0.0),
        (1, "B", 0.5, 0.5),
        (1, "C", 100.0, 100.0),
        (1, "D", None, 3.0),
    ],
    "bead_counts": [
        *[
            (1, "A", "Gfap", 60),
            (1, "A", "Gfap", 60),
            (1, "A", None, 9),
            (1, "B", "Snap25", 30),
        ],
        *[(1, "C", "Snap25", 100), (1, "C", "Actb", 20), (1, "D", "Mbp", 500)],
    ],
    # Cell 4 has zero recorded depth and cell 5 has a null cell type, so both are excluded from the profiles.
    "atlas_cells": [
        (cell_id, "donor", None, celltype, depth, None)
        for cell_id, (celltype, depth) in enumerate(
            [
                ("astro", 100),
                ("astro", 200),
                ("neuron", 1000),
                ("neuron", 0),
                (None, 100),
            ],
            start=1,
        )
    ],
    "atlas_counts": [
        *[(1, "Gfap", 10), (1, "Gfap", 10), (2, "Gfap", 20), (2, "Actb", 20)],
        *[
            (3, "Actb", 30),
            (3, "Snap25", 40),
            (3, "Gfap", 10),
            (3, "Syt1", 50),
            (4, "Snap25", 99),
            (5, "Gfap", 99),
        ],
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        pq.write_table(
            pa.table(dict(zip(schema.names, zip(*rows))), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def assert_rows(df, columns: str, *expected: tuple) -> None:
    actual = sorted(map(tuple, df.selectExpr(*columns.split()).collect()))
    assert actual == [pytest.approx(row) for row in expected]


def test_matrix_preview_sums_duplicates_and_fills_zeros(spark, folder):
    counts_by_gene = {
        "ACTB": [10, 15, 12, 0],
        "MT-CO1": [0, 5, 3, 0],
        "CD3E": [0, 0, 0, 0],
    }
    expected = (
        (gene_pos, cell_pos, symbol, barcode, umis)
        for gene_pos, (symbol, row) in enumerate(counts_by_gene.items(), start=1)
        for cell_pos, (barcode, umis) in enumerate(
            zip(["AAA", "CCC", "GGG", "TTT"], row), start=1
        )
    )
    assert_rows(
        loading.matrix_preview(spark, folder),
        "gene_pos cell_pos symbol barcode umis",
        *expected,
    )


def test_qc_violins_interpolate_quartiles_and_exclude_empty_cells_from_percent_mt(
    spark, folder
):
    assert_rows(
        quality.qc_violins(spark, folder),
        "*",
        (7, "n_count", 4, 0, 7.5, 15, 22.5, 30, 15),
        (7, "n_feature", 4, 0, 0.75, 1.5, 2.25, 3, 1.5),
        (7, "percent_mt", 3, 0, 5, 10, 17.5, 25, 35 / 3),
    )


def test_qc_correlations_exclude_empty_cells(spark, folder):
    assert_rows(
        quality.qc_correlations(spark, folder),
        "*",
        (7, 3, 100 / math.sqrt(200 * 950 / 3), 1),
    )


def test_atlas_profiles_average_depth_normalized_counts_including_zeros(spark, folder):
    assert_rows(
        deconvolution.atlas_profiles(spark, folder),
        "celltype feature n_cells n_detected profile",
        ("astro", "Actb", 2, 1, (0 + 20 / 200) / 2),
        ("astro", "Gfap", 2, 2, (20 / 100 + 20 / 200) / 2),
        ("neuron", "Actb", 1, 1, 0.03),
        ("neuron", "Gfap", 1, 1, 0.01),
        ("neuron", "Snap25", 1, 1, 0.04),
        ("neuron", "Syt1", 1, 1, 0.05),
    )


def test_marker_genes_require_bead_detection_and_higher_log_fc_for_per_bead_fits(
    spark, folder
):
    assert_rows(
        deconvolution.deconvolution_features(spark, folder),
        "celltype feature log_fc for_beads",
        ("astro", "Actb", math.log(0.05 / 0.03), False),
        ("astro", "Gfap", math.log(0.15 / 0.01), True),
        ("neuron", "Snap25", math.log(0.04 / 1e-9), True),
    )


def test_stream_cell_qc_includes_top_up_sequencing_run(spark, folder):
    assert_rows(
        streams.stream_cell_qc(spark, folder),
        "cell_id n_count n_feature percent_mt passes day(last_sequenced_at)",
        (1, 10, 1, 0, False, 4),
        (2, 20, 2, 25, False, 3),
        (3, 30, 3, 10, False, 3),
    )


def test_stream_gene_moments_include_implicit_zeros_for_all_known_cells(spark, folder):
    assert_rows(
        streams.stream_gene_moments(spark, folder),
        "gene_idx n_detected total_umis mean variance",
        (0, 3, 37, 9.25, 42.25),
        (1, 2, 8, 2, 6),
        (3, 1, 15, 3.75, 56.25),
    )


def test_stream_daily_yield_splits_at_midnight_and_keeps_null_timestamps(spark, folder):
    assert_rows(
        streams.stream_daily_yield(spark, folder),
        "run_day n_rows n_unusable total_umis n_cells",
        ("2025-03-03", 6, 1, 41, 3),
        ("2025-03-04", 3, 1, 12, 2),
        ("unknown", 1, 0, 15, 1),
    )


def test_stream_metadata_upsert_ignores_late_events_for_updated_or_deleted_values(
    spark, folder
):
    assert_rows(
        streams.stream_metadata_upsert(spark, folder),
        "cell_id field_name field_value",
        (1, "Review", "other field"),
        (1, "review", "new"),
    )


def test_stream_bead_grid_averages_beads_with_coordinates_per_bin(spark, folder):
    assert_rows(
        streams.stream_bead_grid(spark, folder),
        "n_beads total_umis mean_depth",
        (1, 120, 120),
        (2, 150, 75),
    )
