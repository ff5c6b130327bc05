"""Test that counts and the models joined to them are shuffled compactly and losslessly."""

import numpy as np
import pytest

from cytoweave.operators import dense_layer, pca
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.cell_rows import FeatureIndex
from cytoweave.operators.counts import build_dataset, materialize_bucketed_counts
from cytoweave.operators.depth_model import compute_analytic_residuals
from cytoweave.operators.quality import filter_min_support
from cytoweave.operators.summaries import build_group_heatmap
from tests.compare import assert_same_rows
from tests.inputs import make_dataset
from tests.traffic import shuffled

MATRIX = np.random.default_rng(0).poisson(0.3, (1200, 1000))


def test_packing_and_repartitioning_shuffle_few_bytes_per_count(spark):
    dataset = make_dataset(spark, MATRIX)
    with shuffled(spark) as pack_metrics:
        blocks = pack_cells(dataset)
    with shuffled(spark) as repartition_metrics:
        blocks.packed.repartition(3, "block").write.format("noop").mode("append").save()
    assert pack_metrics.n_bytes < 4 * np.count_nonzero(
        MATRIX
    ) and repartition_metrics.n_bytes < 3 * np.count_nonzero(MATRIX)
    assert blocks.counts().groupBy().sum("umis").first()[0] == MATRIX.sum()


@pytest.mark.parametrize(
    "umis", ["id % 300 + if(id = 7, 9007199254740993, 1)", "(id % 600 + 1) / 4"]
)
def test_large_and_fractional_counts_round_trip_with_many_features(spark, umis):
    rows = spark.range(40_000).selectExpr(
        "id % 5 AS cell_id", "-id AS feature", f"{umis} AS umis"
    )
    feature_index = FeatureIndex.of(build_dataset(spark.range(5).toDF("cell_id"), rows))
    decoded = feature_index.named(
        feature_index.spread(feature_index.gathered(rows, ["cell_id"]))
    ).select(*rows.columns)
    assert_same_rows(decoded, rows)
    assert decoded.exceptAll(rows).isEmpty()


@pytest.fixture
def many_units(spark, monkeypatch):
    """Return residuals for twelve units, with model broadcasting disabled."""
    monkeypatch.setattr(dense_layer, "MAX_BROADCAST_MODEL_ROWS", 0)
    return compute_analytic_residuals(
        pack_cells(
            make_dataset(spark, MATRIX[:, :300], part=np.arange(1200) // 100), "part"
        )
    )


def test_shared_loadings_are_not_shuffled_per_unit(spark, many_units):
    loadings = (
        pca.fit_components(many_units, 50).loadings.filter("unit = 0").drop("unit")
    )
    with shuffled(spark) as metrics:
        scores = sorted(pca.compute_component_scores(many_units, loadings).collect())
    assert 0 < metrics.n_bytes < 12 * 300 * 50 * 8
    replicated_loadings = loadings.crossJoin(spark.range(12).toDF("unit"))
    assert scores == sorted(
        pca.compute_component_scores(many_units, replicated_loadings).collect()
    )


def test_per_unit_loadings_are_shuffled_once(spark, many_units):
    components = pca.fit_components(many_units, 50)
    with shuffled(spark) as metrics:
        scores = sorted(pca.compute_component_scores(many_units, components).collect())
    assert 0 < metrics.n_bytes < 2 * 12 * 300 * 50 * 8
    assert scores == sorted(
        pca.compute_component_scores(many_units, components.loadings).collect()
    )


def test_heatmap_does_not_shuffle_zeros(spark):
    counts = MATRIX[:, :50] // 2
    depths = MATRIX.sum(axis=1)
    dataset = make_dataset(spark, counts, side=np.zeros(1200, int), n_count=depths)
    selected_features = spark.range(50).selectExpr(
        "0L AS side", "id AS rank", "format_string('f%03d', id) AS feature"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with shuffled(spark) as metrics:
            actual = build_group_heatmap(dataset, selected_features, "side").toPandas()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    values = np.log1p(1e4 * counts / depths[:, None])
    expected = np.minimum(
        (values - values.mean(axis=0)) / values.std(axis=0, ddof=1), 10
    )
    np.testing.assert_allclose(
        actual.pivot(index="cell_pos", columns="gene_pos", values="scaled"), expected
    )
    assert 0 < metrics.n_rows < counts.size / 2


def test_bucketing_groups_duplicate_rows_by_cell_before_shuffle(spark):
    original = make_dataset(spark, MATRIX[:200])
    dataset = build_dataset(
        original.cells.filter("cell_id != 3"),
        original.count_rows.union(original.count_rows),
    )
    with shuffled(spark) as metrics:
        bucketed = materialize_bucketed_counts(dataset).counts
    assert bucketed.dtypes == dataset.counts.dtypes
    assert_same_rows(bucketed, dataset.counts)
    assert 0 < metrics.n_bytes < 8 * np.count_nonzero(MATRIX[:200])


def test_join_with_filtered_cells_does_not_sort_counts(spark, capsys):
    filtered = filter_min_support(
        make_dataset(spark, np.tri(6)), min_features=3, min_cells=2
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filtered.counts.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Sort" not in capsys.readouterr().out and filtered.counts.count() == 17


def test_gram_matrix_shuffle_does_not_grow_when_partitions_exceed_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(pca, "SMALL_UNIT_CELLS", 1)
    variance_dfs, n_bytes = [], []
    for n_tasks in (8, 32):
        monkeypatch.setattr(
            "cytoweave.operators.blocks.task_count", lambda _, n_tasks=n_tasks: n_tasks
        )
        layer = compute_analytic_residuals(
            pack_cells(make_dataset(spark, MATRIX[:, :300]), block_cells=30)
        )
        with shuffled(spark) as metrics:
            variance_dfs.append(pca.fit_components(layer, 3).spread)
        n_bytes.append(metrics.n_bytes)
    assert_same_rows(*variance_dfs)
    assert n_bytes[1] < 1.2 * n_bytes[0]
