"""Tests for the utilities that distribute large and skewed inputs across tasks, and for the resulting query plans."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cytoweave import runtime
from cytoweave.functions.geometry import hilbert_index
from cytoweave.operators.ordering import (
    compute_exact_quantiles,
    with_row_number,
    with_group_row_number,
)
from cytoweave.queries import loading, markers, neighborhoods, quality, tissue
from tests.compare import assert_same_rows


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(1000).withColumn("group", F.least(F.col("id") % 7, F.lit(2)))
    descending_df = with_row_number(df.drop("group"), [F.desc("id")], "place", start=1)
    assert dict(descending_df.collect()) == {n: 1000 - n for n in range(1000)}
    grouped = (
        with_group_row_number(df, ["group"], ["id"], "place")
        .toPandas()
        .sort_values("id")
    )
    assert list(grouped["place"]) == list(grouped.groupby("group").cumcount())


def test_exact_quantiles_handle_skewed_group_of_mostly_zeros(spark, many_partitions):
    value = F.when(F.col("id") % 50 > 0, F.greatest(F.sin("id") - 0.5, F.lit(0.0)))
    df = spark.range(3000).select(
        "id",
        F.least(F.floor(F.log2(F.col("id") + 1) / 2), F.lit(3)).alias("group"),
        value.alias("v"),
    )
    probabilities = {"low": 0.0, "middle": 0.5, "high": 0.83, "top": 1.0}
    actual = (
        compute_exact_quantiles(df, ["group"], "v", ["id"], probabilities)
        .toPandas()
        .set_index("group")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual,
        df.toPandas()
        .groupby("group")["v"]
        .quantile(list(probabilities.values()))
        .unstack(),
    )


@pytest.mark.parametrize(
    "constant_bytes, broadcast_rows",
    [(400, 100), (0, 100), (0, 1)],
    ids=["constant", "broadcast", "salted"],
)
def test_every_lookup_strategy_matches_plain_join(
    spark, monkeypatch, constant_bytes, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_CONSTANT_BYTES", constant_bytes)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    lookup_df = spark.createDataFrame(
        [(0, "a", 5, None), (1, "a", 2, "x"), (1, "b", 9, "y")],
        "k bigint, s string, n int, t string",
    )
    df = spark.range(200).selectExpr(
        "id", "if(id = 7, NULL, least(id div 90, 2)) AS k", "'a' AS s"
    )
    lookup = runtime.Lookup(lookup_df, ["k", "s"])
    assert lookup.extent("n") == (2, 9, 16)
    for how in ("inner", "left"):
        expected_df = df.join(lookup_df, ["k", "s"], how)
        assert (
            lookup.attach(df, how).orderBy("id").collect()
            == expected_df.orderBy("id").collect()
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_spreads_only_hot_key_across_partitions(
    spark, many_partitions, how
):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS k")
    lookup_df = spark.range(400).selectExpr("int(id) AS k", "-id AS v").hint("merge")
    joined_df = runtime.join_skewed(skewed_df, lookup_df, ["k"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))
    partition_counts_df = (
        joined_df.select("k", F.spark_partition_id()).distinct().groupBy("k").count()
    )
    assert {
        k for k, n_partitions in partition_counts_df.collect() if n_partitions > 1
    } == (set() if how == "left_anti" else {0})


def test_counts_are_filtered_to_compared_groups_before_shuffle(spark, tiny_dir, capsys):
    markers.markers_between_groups(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    pre_shuffle_fragments = [
        fragment.rpartition("Exchange hash")[2]
        for fragment in plan.split("GreaterThan(umis,0)")[:-1]
    ]
    assert pre_shuffle_fragments and all(
        "LeftSemi" in fragment for fragment in pre_shuffle_fragments
    )


@pytest.mark.parametrize("length", [3, 3000])
def test_lookup_without_join_keys_attaches_to_every_row(spark, length):
    lookup = runtime.Lookup(
        spark.range(length).agg(F.collect_list("id").alias("all")), []
    )
    assert lookup.attach(spark.range(2)).select(F.explode("all")).count() == 2 * length


def test_lookup_collects_wide_rows_only_up_to_broadcast_limit(spark, monkeypatch):
    wide_df = spark.range(500).selectExpr("id", "array_repeat(id, 1000) AS wide")
    collected_tables = []

    def spy_to_arrow(df, to_arrow=type(wide_df).toArrow):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100_000)
    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    assert (
        runtime.Lookup(wide_df, ["id"])
        .attach(spark.range(600))
        .filter("wide[999] = id")
        .count()
        == 500
    )
    assert 0 < sum(table.nbytes for table in collected_tables) < 110_000


def test_empty_lookup_with_string_column_matches_nothing(spark):
    lookup = runtime.Lookup(
        spark.range(0).selectExpr("id", "string(id) AS name"), ["id"]
    )
    assert lookup.is_empty and lookup.table.isEmpty()
    assert lookup.attach(spark.range(1), "left").collect() == [(0, None)]


def test_collect_bounded_raises_above_limit(spark):
    with pytest.raises(ValueError, match="at most 3 labels"):
        runtime.collect_bounded(spark.range(4), "labels", limit=3)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        runtime.shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_cluster_session({}))


def test_hilbert_curve_visits_every_bin_in_unit_steps(spark):
    bins_df = spark.range(256).selectExpr("int(id % 16) AS x", "int(id div 16) AS y")
    curve = (
        bins_df.withColumn("index", hilbert_index(F.col("x"), F.col("y"), 4))
        .toPandas()
        .sort_values("index")
    )
    assert list(curve["index"]) == list(range(256))
    assert (curve[["x", "y"]].diff().abs().sum(axis=1)[1:] == 1).all()


@pytest.mark.parametrize(
    "report",
    [
        loading.fetch_features,
        quality.qc_violins,
        markers.all_markers,
        neighborhoods.snn_graph,
        tissue.bead_grid_bins,
    ],
    ids=lambda report: report.__name__,
)
def test_plans_have_no_cross_join_single_partition_or_row_wise_python_udf(
    spark, tiny_dir, capsys, monkeypatch, report
):
    def explain_and_write(writer, *args, write=DataFrameWriter.parquet):
        writer._df.explain()
        write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    report(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython")
    )


def test_count_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    quality.cell_qc_metrics(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(umis,0)" in plan
        and "ReadSchema: struct<cell_id:bigint,gene_idx:bigint,umis:bigint>" in plan
    )
