"""Test anchor weights against a sequential reference and check their shuffle volume."""

import numpy as np

from cytoweave.operators import transfer
from tests import dense
from tests.inputs import make_points_df
from tests.traffic import shuffled


def test_anchor_weights_match_reference_without_shuffling_each_cell_anchor_pair(
    spark, monkeypatch
):
    monkeypatch.setattr(transfer, "WEIGHTED_CELLS", 400)
    points = np.random.default_rng(0).integers(5, size=(1000, 3)).astype(float)
    anchor_pairs = [
        (query_id, 7 * query_id + offset)
        for query_id in range(0, 200, 5)
        for offset in range(1 + query_id % 3)
    ]
    query_ids, ref_ids = np.array(anchor_pairs).T
    rows = [(0, ref_id, query_id, ref_id % 4 / 3) for query_id, ref_id in anchor_pairs]
    anchors_df = spark.createDataFrame(
        rows, ["unit", "ref_cell_id", "query_cell_id", "score"]
    )
    with shuffled(spark) as shuffle_metrics:
        actual = transfer.compute_anchor_weights(
            anchors_df, make_points_df(spark, {0: points}), 30
        ).toPandas()

    distances = dense.distances(points, points[query_ids])
    nearest_indices = np.sort(np.argsort(distances, kind="stable")[:, :30])
    distances = np.take_along_axis(distances, nearest_indices, axis=1)
    weights = -np.expm1(
        -(1 - distances / distances.max(axis=1, keepdims=True))
        * (ref_ids[nearest_indices] % 4 / 3)
        / 4
    )
    actual = actual.sort_values(["cell_id", "ref_cell_id"])
    np.testing.assert_array_equal(
        actual["ref_cell_id"], ref_ids[nearest_indices].ravel()
    )
    np.testing.assert_allclose(
        actual["share"],
        (weights / weights.sum(axis=1, keepdims=True)).ravel(),
        atol=1e-12,
    )
    assert 0 < shuffle_metrics.n_rows < 6 * len(points)


def test_falls_back_to_uniform_weights_when_all_weights_are_zero(spark):
    anchors_df = spark.createDataFrame(
        [(0, 8, 0, 1.0), (0, 9, 0, 0.5)],
        ["unit", "ref_cell_id", "query_cell_id", "score"],
    )
    weights_df = transfer.compute_anchor_weights(
        anchors_df, make_points_df(spark, {0: np.eye(2), 1: np.eye(2)})
    )
    assert sorted(weights_df.select("cell_id", "share").collect()) == [
        (0, 0.5),
        (0, 0.5),
        (1, 0.5),
        (1, 0.5),
    ]
