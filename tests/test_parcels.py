"""Tests that narrow rows are packed into per-group batches (parcels) for the shuffle without data loss."""

from cytoweave.arrow import unpack_parcels, pack_parcels, map_groups
from tests.compare import assert_same_rows
from tests.traffic import shuffled


def test_pack_unpack_round_trip_preserves_rows(spark):
    input_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id % 4 AS block", "id", "float(id / 8) AS weight"
    )

    def unpack_group(group):
        unpacked = unpack_parcels(group, "id", "weight")
        yield {"id": unpacked.id, "weight": unpacked.weight}

    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            map_groups(
                pack_parcels(input_df, ["block"]),
                ["block"],
                unpack_group,
                "id bigint, weight float",
            ),
            input_df,
        )
    assert shuffle_metrics.n_rows == 3 * 4
