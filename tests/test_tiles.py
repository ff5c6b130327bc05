"""Test that tiled cogroups cover every row pair in groups of any size while keeping tile size bounded."""

import numpy as np

from cytoweave.tiles import CogroupSide, map_tiled_cogroups


def test_skewed_key_yields_each_pair_once_with_bounded_tile_size(spark):
    left_df = spark.range(300).selectExpr("id", "if(id < 250, 0, id % 7) AS key")
    right_df = spark.range(200).selectExpr(
        "id", "if(id < 150, id % 2, id % 5 + 4) AS key"
    )

    def cross_join(left_tile, right_tile):
        pairs = (1000 * left_tile.id[:, None] + right_tile.id).ravel()
        yield {
            "pair": pairs,
            "tile_rows": np.full(
                len(pairs), max(len(left_tile.id), len(right_tile.id))
            ),
        }

    sides = CogroupSide(left_df, "id", 20), CogroupSide(right_df, "id", 20)
    actual = map_tiled_cogroups(
        *sides, ["key"], cross_join, "pair bigint, tile_rows bigint"
    ).toPandas()
    expected = left_df.toPandas().merge(right_df.toPandas(), on="key")
    assert sorted(actual["pair"]) == sorted(1000 * expected["id_x"] + expected["id_y"])
    assert actual["tile_rows"].max() <= 40
