"""Incrementally update a neighbour index and its k-nearest-neighbour lists as points are added and removed.

New points are assigned to the existing centres. Only new points and points that lost a neighbour query the full
index. All other points search only the new points, within the distance to their k-th neighbour, so most need no
comparisons. With an exact index, the result matches a full recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.operators.neighbors import BUCKET_KEY, PointIndex, merge_neighbor_lists
from cytoweave.runtime import attach, run_concurrently, materialize

POINT_KEY = ["unit", "cell_id"]

IndexBuilder = Callable[[DataFrame], PointIndex]


class UpdatedIndex(NamedTuple):
    """The updated index, the neighbour lists of all its points, and the points that required a full index search."""

    index: PointIndex
    lists: DataFrame
    searched: DataFrame


def update_index(
    index: PointIndex,
    neighbor_lists: DataFrame,
    k: int,
    upserts: DataFrame,
    deletes: DataFrame,
    build: IndexBuilder = PointIndex,
) -> UpdatedIndex:
    """Apply one batch of upserts and deletes. Reapplying the same batch leaves the points unchanged.

    Args:
        neighbor_lists: the `k` nearest neighbours of every point in `index`, as returned by its `search`.
        upserts: materialized points to add. An existing point with the same ``unit`` and ``cell_id`` is replaced.
        deletes: ``unit`` and ``cell_id`` of the points to remove. Upserts take precedence; unknown keys are ignored.
        build: builds an index of the same type as `index`.
    """
    changed_keys = materialize(
        deletes.select(*POINT_KEY).union(upserts.select(*POINT_KEY)).distinct()
    )
    retained = attach(index.located, changed_keys, POINT_KEY, "left_anti")
    new_index, delta_index, stale_keys = run_concurrently(
        upserts.sparkSession,
        lambda: _reindex_points(index, retained, upserts, build),
        lambda: build(upserts),
        lambda: materialize(_find_reverse_neighbors(neighbor_lists, changed_keys)),
    )
    queries = upserts.select(*POINT_KEY, "vec").union(
        retained.join(stale_keys, POINT_KEY, "left_semi").select(*POINT_KEY, "vec")
    )
    radius = F.coalesce(F.get("distances", k - 1), F.lit(math.inf))
    valid_lists = materialize(
        retained.join(stale_keys, POINT_KEY, "left_anti")
        .join(neighbor_lists, POINT_KEY)
        .withColumn("radius", radius)
    )
    recomputed_lists, delta_lists = run_concurrently(
        upserts.sparkSession,
        lambda: new_index.search(k, queries),
        lambda: delta_index.search_within(k, valid_lists),
    )
    merged_lists = merge_neighbor_lists(
        delta_lists.unionByName(valid_lists.select(*delta_lists.columns)), k
    )
    return UpdatedIndex(
        new_index, materialize(recomputed_lists.unionByName(merged_lists)), queries
    )


def _find_reverse_neighbors(neighbor_lists: DataFrame, points: DataFrame) -> DataFrame:
    """Return the keys of the points whose neighbour list contains any of `points`."""
    edges = neighbor_lists.select(
        "unit", F.col("cell_id").alias("owner"), F.explode("neighbors").alias("cell_id")
    )
    return (
        attach(edges, points, POINT_KEY, "left_semi")
        .selectExpr("unit", "owner AS cell_id")
        .distinct()
    )


def _reindex_points(
    index: PointIndex, retained: DataFrame, upserts: DataFrame, build: IndexBuilder
) -> PointIndex:
    """Index the retained and upserted points, reusing the centres of `index` unless a rebuild is needed."""
    if _needs_new_centres(index, retained, upserts):
        return build(
            materialize(
                retained.select(*POINT_KEY, "vec").union(
                    upserts.select(*POINT_KEY, "vec")
                )
            )
        )
    return index.holding(materialize(retained.unionByName(index.locate(upserts))))


def _needs_new_centres(
    index: PointIndex, retained: DataFrame, upserts: DataFrame
) -> bool:
    """Return whether any unit is new, has an emptied bucket, or exceeds twice the target size of its buckets.

    A unit that only grows is therefore re-clustered each time it roughly doubles.
    """
    point_counts = (
        index.sizes.table.select(*BUCKET_KEY, F.lit(0).alias("n_points"))
        .union(retained.select(*BUCKET_KEY, F.lit(1)))
        .union(upserts.select("unit", F.lit(None), F.lit(1)))
    )
    bucket_sizes = point_counts.groupBy(*BUCKET_KEY).agg(
        F.sum("n_points").alias("n_points")
    )
    capacity = F.greatest(
        2 * index.tiling.bucket_points * F.count("bucket"),
        F.lit(index.tiling.tile_points),
    )
    needs_rebuild = (
        (F.count("bucket") == 0)
        | (F.min("n_points") == 0)
        | (F.sum("n_points") > capacity)
    )
    return (
        not bucket_sizes.groupBy("unit")
        .agg(needs_rebuild.alias("unsuited"))
        .filter("unsuited")
        .isEmpty()
    )
