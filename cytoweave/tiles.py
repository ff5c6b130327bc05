"""Cogroup two tables by key in tasks of bounded size, salting skewed keys into tiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, KernelOutput, map_cogroups
from cytoweave.functions.columns import each_below
from cytoweave.runtime import Lookup


class CogroupSide(NamedTuple):
    """One cogroup input: a table, the column hashed to assign its rows to tiles, and the target rows per tile.

    The table is scanned more than once, so it should be materialized or cheap to compute.
    """

    rows: DataFrame
    row_id: str
    tile_rows: int


def map_tiled_cogroups(
    left: CogroupSide,
    right: CogroupSide,
    keys: Sequence[str],
    kernel: Callable[[Columns, Columns], KernelOutput],
    schema: str,
) -> DataFrame:
    """Run `map_cogroups` on groups of any size, splitting a skewed side into tiles and replicating the other per tile.

    Each left row is cogrouped exactly once with each right row of its key. The result has only the columns of `schema`.
    """
    tagged_keys = left.rows.select(*keys, F.lit(True).alias("is_left")).union(
        right.rows.select(*keys, F.lit(False))
    )
    tile_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if(F.col("is_left")) / left.tile_rows).alias("n_left"),
        F.ceil(F.count_if(~F.col("is_left")) / right.tile_rows).alias("n_right"),
    )
    skewed_keys = Lookup(tile_counts.filter("n_left > 1 OR n_right > 1"), keys)

    def get_tile_count(side_name: str) -> Column:
        return F.greatest(f"n_{side_name}", F.lit(1))

    def assign_tiles(side: CogroupSide, side_name: str, other_name: str) -> DataFrame:
        df = side.rows.withColumns({f"_{key}": F.col(key) for key in keys})
        if skewed_keys.is_empty:
            return df
        df = skewed_keys.attach(df, "left").withColumn(
            f"_{side_name}", F.pmod(F.xxhash64(side.row_id), get_tile_count(side_name))
        )
        return df.withColumn(
            f"_{other_name}", each_below(get_tile_count(other_name))
        ).drop("n_left", "n_right")

    tile_key = [
        f"_{key}"
        for key in (keys if skewed_keys.is_empty else [*keys, "right", "left"])
    ]
    return map_cogroups(
        assign_tiles(left, "left", "right"),
        assign_tiles(right, "right", "left"),
        tile_key,
        kernel,
        schema,
    ).drop(*tile_key)
