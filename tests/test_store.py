"""Tests for saving, loading and upserting tables."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cytoweave import Dataset
from cytoweave.operators.metadata import attach_assay
from cytoweave.operators.normalize import with_log_normalized_layer
from cytoweave.queries.loading import upsert_topup_counts
from cytoweave.queries.loading_sql import UPSERTED_COUNTS
from cytoweave.sources.count_store import CountStore
from cytoweave.sources.datasets import load_dataset, save_dataset
from cytoweave.sources.store import (
    CELL_PARTITION_COL,
    IncompleteSnapshotError,
    SnapshotStore,
    UpsertFolder,
    cell_partition_expr,
    compute_id_ranges,
    load_tables,
    merge_latest_by_key,
    save_tables,
    prune_by_cell_ids,
    prune_partitions,
)
from cytoweave.sources.tables import SchemaError, read_atlas, read_table
from tests.compare import assert_same_rows, run_sql


def parts(dataset: Dataset) -> dict:
    layers = {
        (name, layer): table
        for name, assay in dataset.assays.items()
        for layer, table in assay.layers.items()
    }
    features = {name: assay.features for name, assay in dataset.assays.items()}
    return {
        "cells": dataset.cells,
        **layers,
        **features,
        **dataset.cell_tables,
        **dataset.graphs,
        **dataset.models,
    }


def test_dataset_round_trips_when_overwriting_its_source(spark, awkward_dir, tmp_path):
    atlas = with_log_normalized_layer(read_atlas(spark, awkward_dir))
    scores_df = atlas.cells.select(
        "cell_id", F.lit("B1/2 +").alias("feature"), F.lit(0.5).alias("value")
    )
    atlas = attach_assay(atlas, "predictions", scores_df).with_default_assay(
        "predictions"
    )
    atlas = atlas.with_graphs(empty=spark.range(0)).with_models(levels=spark.range(3))

    save_dataset(atlas, tmp_path)
    save_dataset(load_dataset(spark, tmp_path), tmp_path)
    restored = load_dataset(spark, tmp_path)
    assert (restored.default_assay, restored.cell_key) == ("predictions", ("cell_id",))
    assert parts(restored).keys() == parts(atlas).keys()
    for name, table in parts(atlas).items():
        assert_same_rows(parts(restored)[name], table, tolerance=0)


def test_incomplete_snapshot_is_never_read(spark, tmp_path):
    def run_failing_save():
        with pytest.raises(Exception, match="stopped"):
            save_tables(
                tmp_path,
                numbers=spark.range(9),
                broken=spark.range(1).selectExpr("int(raise_error('stopped')) AS n"),
            )

    run_failing_save()
    with pytest.raises(IncompleteSnapshotError):
        load_tables(spark, tmp_path)
    save_tables(tmp_path, numbers=spark.range(2), other=spark.range(1))
    run_failing_save()
    assert load_tables(spark, tmp_path)["numbers"].count() == 2
    save_tables(tmp_path, numbers=spark.range(3))
    assert {
        name: table.count() for name, table in load_tables(spark, tmp_path).items()
    } == {"numbers": 3}


def test_corrupt_snapshots_are_rejected(spark, tmp_path):
    save_tables(tmp_path, numbers=spark.range(100, numPartitions=2))
    first_file, second_file = sorted(tmp_path.rglob("part-*.parquet"))
    second_file.unlink()
    with pytest.raises(IncompleteSnapshotError):
        load_tables(spark, tmp_path)
    pq.write_table(pa.table({"id": ["text"]}), first_file.with_name("a.parquet"))
    with pytest.raises(SchemaError):
        load_tables(spark, tmp_path)


def test_input_schemas_are_validated(spark, tmp_path):
    pq.write_table(
        pa.table({"gene_idx": ["1"], "symbol": ["A"]}), tmp_path / "genes.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="gene_idx should be bigint but is string; accession .* missing",
    ):
        read_table(spark, tmp_path, "genes")


def test_upserts_keep_latest_row_after_compaction(spark, tmp_path):
    store = UpsertFolder(
        spark, tmp_path, merge_latest_by_key(rows=["id"]), max_deltas=2
    )
    for batch_id in [0, 1, 2, 3, 4, 1]:
        store.apply(
            {"rows": spark.range(batch_id, 6).withColumn("by", F.lit(batch_id))},
            str(batch_id),
        )
    assert dict(store.tables()["rows"].collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
    }
    assert store.folder.latest().properties["live"] == [5]
    store.apply({"rows": spark.range(1).withColumn("by", F.lit(5))})
    assert store.folder.superseded() == [
        f"{tmp_path}/v0000{version}" for version in (1, 2, 3, 4)
    ]


def test_topup_is_idempotent_and_renormalises_only_affected_cells(spark, tmp_path):
    def make_counts_df(day, *triplets):
        counts_df = spark.createDataFrame(
            list(triplets), "cell_id bigint, gene_idx bigint, umis bigint"
        )
        return counts_df.withColumn(
            "sequenced_at", F.timestamp_seconds(F.lit(86_400 * day))
        )

    store = CountStore(spark, tmp_path)
    store.add(make_counts_df(1, (1, 1, 2), (1, 2, 2), (2, 1, 7)), "first")
    for _ in range(2):
        store.add(make_counts_df(2, (1, 2, 1), (1, 3, 2), (1, 3, 3)), "top-up")
    stored = store.read().toPandas().sort_values(["cell_id", "gene_idx"])
    assert list(stored["umis"]) == [2, 3, 5, 7]
    assert list(stored["outcome"]) == ["kept", "updated", "inserted", "kept"]
    np.testing.assert_allclose(np.expm1(stored["value"]), [2000, 3000, 5000, 10000])


def test_incremental_load_of_new_and_rewritten_files_matches_full_load(
    spark, awkward_dir, tmp_path
):
    counts = pq.read_table(f"{awkward_dir}/droplet_counts.parquet")
    landing_dir = tmp_path / "droplet_counts.parquet"
    first, second, third = np.array_split(
        np.random.default_rng(0).permutation(len(counts)), 3
    )
    for name in ("droplets.parquet", "genes.parquet"):
        shutil.copyfile(f"{awkward_dir}/{name}", tmp_path / name)
    landing_dir.mkdir()

    for name, row_indices in (
        ("a", first),
        ("a", np.append(first, second)),
        ("b [new]", third),
    ):
        pq.write_table(counts.take(row_indices), landing_dir / f"{name}.parquet")
        stored_df = upsert_topup_counts(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(stored_df, run_sql(UPSERTED_COUNTS, awkward_dir))
    assert SnapshotStore(spark, tmp_path / "out").latest().properties["live"] == [
        3,
        4,
        5,
        6,
    ]
    upsert_topup_counts(spark, str(tmp_path), tmp_path / "out")
    assert SnapshotStore(spark, tmp_path / "out").next_number() == 7


def test_small_batches_do_not_rewrite_large_snapshot_or_read_unaffected_partitions(
    spark, tmp_path
):
    def make_cells_df(n_cells, batch_id):
        return (
            spark.range(n_cells)
            .selectExpr("id AS cell_id", f"hash(id, {batch_id}) AS v")
            .select("*", cell_partition_expr())
        )

    store = UpsertFolder(
        spark,
        tmp_path,
        merge_latest_by_key(rows=[CELL_PARTITION_COL, "cell_id"]),
        CELL_PARTITION_COL,
        max_deltas=2,
    )
    for batch_id, n_cells in enumerate([8000, 3, 3]):
        store.apply({"rows": make_cells_df(n_cells, batch_id)})
    assert store.folder.latest().properties["live"] == [1, 3]

    pruned_df = prune_partitions(
        store.tables()["rows"], make_cells_df(3, 0), CELL_PARTITION_COL
    )
    for unaffected_file in tmp_path.glob(
        f"v00001/rows/{CELL_PARTITION_COL}=[1-9]/*.parquet"
    ):
        unaffected_file.unlink()
    assert pruned_df.count() == 1024
    assert_same_rows(pruned_df.filter("cell_id < 3"), make_cells_df(3, 2))


def test_batch_spanning_all_partitions_reads_only_matching_parquet_pages(
    spark, tmp_path
):
    history_df = (
        spark.range(1_000_000)
        .selectExpr("id AS cell_id")
        .orderBy(F.hash("cell_id"))
        .select("*", cell_partition_expr())
    )
    spark.conf.set("parquet.page.row.count.limit", "500")
    try:
        stored_df = (
            SnapshotStore(spark, tmp_path)
            .write({"rows": history_df}, partition=CELL_PARTITION_COL)
            .read("rows")
        )
    finally:
        spark.conf.unset("parquet.page.row.count.limit")

    batch_df = stored_df.filter("cell_id < 40000 OR cell_id >= 990000")
    pruned_df = prune_by_cell_ids(stored_df, batch_df)
    assert sorted(pruned_df.toArrow()["cell_id"].to_pylist()) == [
        *range(40_000),
        *range(990_000, 1_000_000),
    ]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 50_000 <= scan.metrics().apply("numOutputRows").value() < 100_000


@pytest.mark.parametrize(
    "ids, ranges",
    [
        ([], []),
        ([5, 5], [(5, 5)]),
        ([-900, 1, 2, 40, 3000, 3001], [(-900, -900), (1, 40), (3000, 3001)]),
        ([2**63 - 2, 2**63 - 1], [(2**63 - 2, 2**63 - 1)]),
        (
            [-(2**63), 0, 2**63 - 1],
            [(-(2**63), -(2**63)), (0, 0), (2**63 - 1, 2**63 - 1)],
        ),
    ],
)
def test_id_ranges_split_at_largest_gaps(spark, ids, ranges):
    cells_df = spark.range(1).select(
        F.explode(F.lit(ids).cast("array<bigint>")).alias("cell_id")
    )
    assert compute_id_ranges(cells_df, max_ranges=3) == ranges
