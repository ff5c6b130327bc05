"""Tests for the dataset container and the operators that transform it."""

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.merge import union_datasets, with_surrogate_key
from cytoweave.operators.metadata import (
    add_metadata,
    attach_assay,
    rename_levels,
    set_identity,
)
from cytoweave.operators.normalize import with_log_normalized_layer
from cytoweave.operators.quality import filter_min_support, with_cell_totals, with_depth
from cytoweave.operators.spatial import TissueCrop
from cytoweave.operators.subset import get_cells_by_identity, drop_cells, filter_cells
from cytoweave.queries import quality, quality_sql
from cytoweave.sources.datasets import load_dataset
from tests.compare import run_sql_to_pandas
from tests.inputs import INF, NAN, make_dataset


def ids(df) -> set[int]:
    return {row.cell_id for row in df.collect()}


@pytest.fixture
def small(spark):
    return make_dataset(
        spark,
        np.array([[1, 0, 2], [0, 3, 0], [4, 5, 6], [0, 0, 0]]),
        kind=[10, 9, None, 10],
    )


def test_cell_filters_apply_to_all_tables_and_drop_graphs(spark, small):
    full = (
        with_log_normalized_layer(small)
        .with_cell_tables(notes=small.cells)
        .with_graphs(snn=spark.range(1))
    )
    filtered = filter_cells(full, F.col("kind") == 10)
    complement = drop_cells(full, F.col("kind") == 10)
    assert (
        ids(filtered.cells),
        ids(filtered.cell_tables["notes"]),
        ids(complement.cells),
    ) == ({0, 3}, {0, 3}, {1, 2})
    assert ids(filtered.counts) == ids(filtered.layer("data")) == {0}
    assert dict(with_depth(filtered).cells.select("cell_id", "n_count").collect()) == {
        0: 3,
        3: 0,
    }
    assert filtered.graphs == {} and filtered.features.count() == 3


def test_min_support_filters_are_each_applied_once(small):
    filtered = with_cell_totals(filter_min_support(small, min_features=2, min_cells=2))
    assert sorted(
        filtered.cells.select("cell_id", "n_count", "n_feature").collect()
    ) == [(0, 3, 2), (2, 10, 2)]
    assert sorted(filtered.features.collect()) == [("f000",), ("f002",)]


def test_rename_levels_uses_numeric_order_and_keeps_unmapped_levels(small):
    renamed = rename_levels(set_identity(small, "kind"), ["nine"])
    assert dict(renamed.cells.select("cell_id", "ident").collect()) == {
        0: "10",
        1: "nine",
        2: None,
        3: "10",
    }
    assert dict(renamed.models["levels"].collect()) == {"nine": 0, "10": 1}


def test_add_metadata_overwrites_columns_and_keeps_all_cells(spark, small):
    cells = add_metadata(
        small,
        spark.createDataFrame([(1, "x"), (99, "y")], "cell_id bigint, kind string"),
    ).cells
    assert dict(cells.collect()) == {0: None, 1: "x", 2: None, 3: None}


def test_get_cells_by_identity(small):
    assert sorted(
        get_cells_by_identity(set_identity(small, "kind"), ["10", "11"]).collect()
    ) == [("10", 0), ("10", 3)]


def test_unknown_cells_assays_and_layers_raise_errors(spark, small):
    with pytest.raises(ValueError, match="99"):
        attach_assay(
            small,
            "scores",
            spark.createDataFrame(
                [(99, "a", 1.0)], "cell_id bigint, feature string, value double"
            ),
        )
    with pytest.raises(KeyError, match="scores"):
        small.with_default_assay("scores")
    with pytest.raises(KeyError, match="data"):
        small.layer("data")


def test_union_keeps_cells_with_colliding_ids_distinct(spark, small):
    other = with_log_normalized_layer(
        make_dataset(spark, np.array([[0, 0, 0, 7]]), extra=["z"])
    )
    merged = with_surrogate_key(union_datasets({"a": small, "b": other}), "merged_id")
    totals = with_cell_totals(merged).cells.select(
        "merged_id", "orig_ident", "n_count", "extra"
    )
    assert sorted(totals.collect()) == [
        (0, "a", 3, None),
        (1, "a", 3, None),
        (2, "a", 15, None),
        (3, "a", 0, None),
        (4, "b", 7, "z"),
    ]
    assert merged.features.count() == 4 and list(merged.assay().layers) == ["counts"]


def test_union_can_be_packed_with_composite_key(small):
    blocks = pack_cells(union_datasets({"a": small, "b": small}))
    assert dict(blocks.cells.select("cell_id", "n_count").collect()) == {
        0: 3,
        1: 3,
        2: 15,
        4: 3,
        5: 3,
        6: 15,
    }


def test_crop_includes_boundary_and_spots_with_missing_coordinates(spark):
    included = [
        (5000, 2719),
        (7835, 3000),
        (6000, 8000),
        (7715, 5747),
        (4960, 9395),
        (None, None),
        (INF, 9000),
        (NAN, NAN),
    ]
    excluded = [
        (5000, 2718),
        (7836, 3000),
        (6000, 8100),
        (7715, 5748),
        (None, 100),
        (9000, NAN),
    ]
    rows = [(1, x and float(x), y and float(y)) for x, y in included + excluded] + [
        (None, 5000.0, 5000.0),
        (5, 5000.0, 5000.0),
    ]
    inside = spark.createDataFrame(rows, "region_no int, x double, y double").select(
        TissueCrop().contains()
    )
    assert [row[0] for row in inside.collect()] == [True] * len(included) + [False] * (
        len(excluded) + 2
    )


def test_qc_filter_writes_passing_cells_and_all_genes(spark, awkward_dir, tmp_path):
    qc_summary = quality.qc_filter_cells(spark, awkward_dir, tmp_path).toPandas()
    stored = load_dataset(spark, tmp_path)
    assert (stored.cells.count(), stored.counts.count()) == (
        qc_summary["n_kept"].sum(),
        qc_summary["kept_entries"].sum(),
    )
    assert stored.features.count() == len(run_sql_to_pandas("FROM genes", awkward_dir))


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    cells = run_sql_to_pandas(quality_sql.CELL_METRICS, data_dir).query("n_count > 0")
    estimates = quality.qc_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 3 * 99
    for metric, percentile, n_cells, estimate in estimates:
        assert n_cells == len(cells)
        assert (cells[metric] < estimate - 1e-9).sum() <= (
            percentile / 100 + 0.001
        ) * n_cells + 1
        assert (cells[metric] <= estimate + 1e-9).sum() >= (
            percentile / 100 - 0.001
        ) * n_cells - 1
