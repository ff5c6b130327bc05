"""Transfer labels from an atlas to query cells through anchors, following Stuart et al. 2019.

Each query unit is matched against the atlas independently. Atlas and query ids may overlap, as they are treated as
separate id spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, KernelOutput, map_cogroups
from cytoweave.functions.columns import long_zero, get_schema_ddl
from cytoweave.operators.beam_search import BeamSearch
from cytoweave.operators.inverted_lists import InvertedListsBuilder
from cytoweave.operators.neighbors import (
    PointIndex,
    SiteSearch,
    truncate_neighbors,
    nearest_sites,
)
from cytoweave.runtime import Lookup, run_concurrently, materialize

UNASSIGNED = "Unassigned"
MIN_SCORE = 0.75
K_SCORE = 30
WEIGHTED_CELLS = 8192


class TransferSearchConfig(NamedTuple):
    """The index builder for finding anchors and the search for each cell's nearest anchors. Both default to exact."""

    index: Callable[[DataFrame], PointIndex] = PointIndex
    nearest_sites: SiteSearch = nearest_sites

    @classmethod
    def of(cls, approximate: bool) -> TransferSearchConfig:
        """Return the exact config, or the near-linear approximate one, which misses a few neighbors.

        The choice never depends on data size.
        """
        return cls(InvertedListsBuilder(), BeamSearch()) if approximate else cls()


class ReferenceAtlas(NamedTuple):
    """An atlas index and each atlas cell's `K_SCORE` nearest neighbors, reusable across transfers."""

    index: PointIndex
    neighborhoods: DataFrame | None = None

    @classmethod
    def of(
        cls, atlas: DataFrame, search: TransferSearchConfig = TransferSearchConfig()
    ) -> ReferenceAtlas:
        index = search.index(atlas)
        return cls(index, materialize(index.search(K_SCORE)))

    def around(self, cells: DataFrame, k: int) -> DataFrame:
        """Return the neighbor lists of the atlas cells whose ``unit`` and ``cell_id`` are in `cells`.

        The index is searched only if the precomputed lists are missing or `k` exceeds `K_SCORE`.
        """
        if self.neighborhoods is not None and k <= K_SCORE:
            return truncate_neighbors(
                self.neighborhoods.join(cells, ["unit", "cell_id"], "left_semi"), k
            )
        return self.index.search(
            k, self.index.located.join(cells, ["unit", "cell_id"], "left_semi")
        )


def find_anchors(
    atlas: DataFrame | ReferenceAtlas,
    query: DataFrame,
    atlas_unit: Column | None = None,
    k_anchor: int = 5,
    k_score: int = K_SCORE,
    search: TransferSearchConfig = TransferSearchConfig(),
) -> DataFrame:
    """Find anchors: pairs of an atlas cell and a query cell that are mutual `k_anchor`-nearest neighbors.

    Args:
        atlas, query: materialized points in the same space. A `ReferenceAtlas` is not reindexed.
        atlas_unit: an expression that maps a query ``unit`` to its atlas unit; defaults to unit 0.

    Returns the query's ``unit``, ``ref_cell_id``, ``query_cell_id``, ``shared`` and ``score``. ``shared`` is the
    overlap of the two cells' neighborhoods (`k_score` cells per dataset), and ``score`` rescales it to 0..1 between
    the unit's 1st and 90th percentiles. The reverse search runs only for atlas cells that some query cell selected as
    a candidate, so the cost scales with the number of query cells regardless of how many units share the atlas.
    """
    if k_anchor > k_score:
        raise ValueError("k_anchor must not exceed k_score.")
    spark = query.sparkSession
    ref_unit = long_zero() if atlas_unit is None else atlas_unit.cast("bigint")
    reference, query_index = run_concurrently(
        spark,
        lambda: (
            atlas
            if isinstance(atlas, ReferenceAtlas)
            else ReferenceAtlas(search.index(atlas))
        ),
        lambda: search.index(query),
    )

    def materialize_neighbors(
        neighbor_lists: DataFrame, id_col: str, neighbors_col: str
    ) -> DataFrame:
        return materialize(
            neighbor_lists.select(
                "unit",
                F.col("cell_id").alias(id_col),
                F.col("neighbors").alias(neighbors_col),
            )
        )

    def take_nearest(neighbors_col: str) -> Column:
        return F.slice(neighbors_col, 1, k_anchor)

    query_by_ref_unit = query.withColumn("unit", ref_unit)
    query_in_atlas, query_in_query = run_concurrently(
        spark,
        lambda: materialize_neighbors(
            reference.index.search(k_score, query_by_ref_unit),
            "query_cell_id",
            "query_in_atlas",
        ),
        lambda: materialize_neighbors(
            query_index.search(k_score), "query_cell_id", "query_in_query"
        ),
    )
    query_in_atlas = query_in_atlas.drop("unit")

    forward_pairs = query_in_atlas.select(
        "query_cell_id", take_nearest("query_in_atlas").alias("picks")
    )
    forward_pairs = forward_pairs.join(
        query_in_query.select("unit", "query_cell_id"), "query_cell_id"
    )
    forward_pairs = forward_pairs.select(
        "unit", F.explode("picks").alias("ref_cell_id"), "query_cell_id"
    )
    candidate_keys = forward_pairs.select(
        "unit", ref_unit.alias("home"), F.col("ref_cell_id").alias("cell_id")
    ).distinct()
    atlas_points = reference.index.located.select(
        F.col("unit").alias("home"), "cell_id", "vec"
    )
    candidate_points = materialize(
        candidate_keys.join(atlas_points, ["home", "cell_id"])
    )
    candidate_ref_keys = candidate_points.select(F.col("home").alias("unit"), "cell_id")
    ref_in_query, ref_in_atlas = run_concurrently(
        spark,
        lambda: materialize_neighbors(
            query_index.search(k_score, candidate_points), "ref_cell_id", "ref_in_query"
        ),
        lambda: materialize_neighbors(
            reference.around(candidate_ref_keys, k_score), "ref_cell_id", "ref_in_atlas"
        ),
    )
    reverse_pairs = ref_in_query.select(
        "unit",
        "ref_cell_id",
        F.explode(take_nearest("ref_in_query")).alias("query_cell_id"),
    )
    mutual_pairs = materialize(reverse_pairs.join(forward_pairs, forward_pairs.columns))

    # Join neighbor lists to mutual pairs only, and reduce the first two lists to a count before joining the other two.
    atlas_overlap = F.size(F.array_intersect("ref_in_atlas", "query_in_atlas"))
    query_overlap = F.size(F.array_intersect("ref_in_query", "query_in_query"))
    anchors = (
        mutual_pairs.join(ref_in_query, ["unit", "ref_cell_id"])
        .join(query_in_query, ["unit", "query_cell_id"])
        .select(*mutual_pairs.columns, query_overlap.alias("in_query"))
        .join(ref_in_atlas.drop("unit"), "ref_cell_id")
        .join(query_in_atlas, "query_cell_id")
        .select(
            *mutual_pairs.columns, (atlas_overlap + F.col("in_query")).alias("shared")
        )
    )
    return _with_anchor_scores(materialize(anchors))


def _with_anchor_scores(anchors: DataFrame) -> DataFrame:
    # The overlap has at most 2 * k_score + 1 distinct values, which bounds the exact percentile's aggregation state.
    percentiles = anchors.groupBy("unit").agg(
        F.percentile("shared", [0.01, 0.9]).alias("limits")
    )
    low, high = F.col("limits")[0], F.col("limits")[1]
    score = F.when(
        high > low,
        F.greatest(
            F.least((F.col("shared") - low) / (high - low), F.lit(1.0)), F.lit(0.0)
        ),
    )
    return (
        Lookup(percentiles, ["unit"])
        .attach(anchors)
        .withColumn("score", score.otherwise(1.0))
        .drop("limits")
    )


def compute_anchor_weights(
    anchors: DataFrame,
    query: DataFrame,
    k_weight: int = 50,
    search: TransferSearchConfig = TransferSearchConfig(),
) -> DataFrame:
    """Return each query ``cell_id`` with its `k_weight` nearest anchors, their columns and their weight ``share``.

    An anchor's position is that of its query cell in `query`. Weights increase with proximity and anchor score, and
    are normalized to sum to 1 per cell. If all of a cell's weights are zero, its anchors are weighted equally.
    """
    anchors = materialize(anchors)
    anchor_sites = anchors.select("unit", F.col("query_cell_id").alias("cell_id"))
    # A tile is a batch of consecutive neighbor lists. It only sets the cogroup key, not which anchors a cell gets.
    tile_id = F.floor(F.monotonically_increasing_id() / WEIGHTED_CELLS)
    neighbor_lists = materialize(
        search.nearest_sites(query, anchor_sites, k_weight).withColumn("_tile", tile_id)
    )
    tile_sites = neighbor_lists.select(
        "unit", "_tile", F.explode("neighbors").alias("query_cell_id")
    ).distinct()
    passthrough_cols = [name for name in anchors.columns if name != "unit"]
    kernel = partial(_weight_nearest_anchors, k=k_weight, carried=passthrough_cols)
    schema = (
        f"cell_id bigint, {get_schema_ddl(anchors, passthrough_cols)}, share double"
    )
    weighted = map_cogroups(
        neighbor_lists,
        tile_sites.join(anchors, ["unit", "query_cell_id"]),
        ["unit", "_tile"],
        kernel,
        schema,
    )
    return weighted.select("cell_id", *anchors.columns, "share")


def _weight_nearest_anchors(
    cells: Columns, anchors: Columns, k: int, carried: Sequence[str]
) -> KernelOutput:
    """Select and weight up to `k` anchors per cell, in neighbor list order and by ``ref_cell_id`` within a site."""
    order = np.lexsort((anchors.ref_cell_id, anchors.query_cell_id))
    starts, ends = (
        np.searchsorted(anchors.query_cell_id[order], cells.neighbors, side)
        for side in ("left", "right")
    )
    n_selected = np.diff(
        np.minimum(np.cumsum(ends - starts, axis=1), k), prepend=0
    ).ravel()
    neighbor_idx = np.repeat(np.arange(len(n_selected)), n_selected)
    anchor_idx = order[
        (starts.ravel() - np.cumsum(n_selected) + n_selected)[neighbor_idx]
        + np.arange(len(neighbor_idx))
    ]
    cell_idx = neighbor_idx // cells.neighbors.shape[1]
    distances = cells.distances.ravel()[neighbor_idx]

    anchor_counts = np.bincount(cell_idx)
    max_distances = distances[np.cumsum(anchor_counts)[cell_idx] - 1]
    proximity = 1 - np.divide(
        distances, max_distances, out=np.ones(len(cell_idx)), where=max_distances > 0
    )
    weights = -np.expm1(-proximity * anchors.score[anchor_idx] / 4)
    weight_sums = np.bincount(cell_idx, weights)[cell_idx]
    yield {
        "cell_id": cells.cell_id[cell_idx],
        **{
            name: pa.array(getattr(anchors, name), from_pandas=True).take(anchor_idx)
            for name in carried
        },
        "share": np.divide(
            weights,
            weight_sums,
            out=1 / anchor_counts[cell_idx],
            where=weight_sums != 0,
        ),
    }


def compute_class_scores(
    anchors: DataFrame,
    query: DataFrame,
    labels: DataFrame,
    search: TransferSearchConfig = TransferSearchConfig(),
) -> DataFrame:
    """Sum the weights from `compute_anchor_weights` per query cell and ``label``. Units without anchors yield no rows.

    `labels` has the atlas's ``cell_id`` and ``label``. It is joined to the small anchor table before weighting, so
    that all of a cell's anchors stay in the task that ranked them.
    """
    labeled_anchors = anchors.join(
        labels.select(F.col("cell_id").alias("ref_cell_id"), "label"), "ref_cell_id"
    )
    weights = compute_anchor_weights(labeled_anchors, query, search=search)
    return weights.groupBy("unit", "cell_id", "label").agg(
        F.least(F.sum("share"), F.lit(1.0)).alias("score")
    )


def fill_missing_classes(
    scores: DataFrame, cells: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per cell and class. Missing scores default to 0; cells with no scores get uniform scores."""
    classes = Lookup(
        labels.agg(F.sort_array(F.collect_set("label")).alias("classes")), []
    )
    score_map = F.map_from_entries(F.collect_list(F.struct("label", "score")))
    scores_by_cell = scores.groupBy("unit", "cell_id").agg(score_map.alias("known"))
    joined = classes.attach(
        cells.select("unit", "cell_id").join(
            scores_by_cell, ["unit", "cell_id"], "left"
        )
    )
    score = F.when(F.col("known").isNull(), F.try_divide(F.lit(1), F.size("classes")))
    score = score.otherwise(F.coalesce(F.col("known")[F.col("label")], F.lit(0.0)))
    return joined.withColumn("label", F.explode("classes")).select(
        "unit", "cell_id", "label", score.alias("score")
    )


def select_top_classes(scores: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``top_label``, ``top_score`` and ``predicted_id`` for each ``cell_id``.

    ``predicted_id`` is the top label if its score exceeds `min_score`, and `UNASSIGNED` otherwise.
    """
    sort_key = F.struct((-F.round("score", 9)).alias("falling"), "label", "score")
    top_classes = scores.groupBy("cell_id").agg(F.min(sort_key).alias("best"))
    return top_classes.select(
        "cell_id",
        F.col("best.label").alias("top_label"),
        F.col("best.score").alias("top_score"),
        F.when(-F.col("best.falling") > min_score, F.col("best.label"))
        .otherwise(UNASSIGNED)
        .alias("predicted_id"),
    )
