"""Approximate search for the largest inner products, by stable projections (Sun et al. 2014).

One more coordinate puts all vectors on a sphere, where a larger inner product is a smaller distance. A few Gaussian
projections of these points are indexed by a kd-tree. A pair's squared distance in projection, divided by its true one,
follows a chi-square law. A query therefore takes its projected neighbours from near to far, verifies them on the
original vectors, and stops once that law makes it unlikely that anything farther out beats its k-th best.

The top of the tree cuts the rows into *tiles*, and a task grows the rest over its own. A query searches its own tile
first and is then sent to just those others that its stopping test leaves open. No number of candidates is fixed: on
vectors without any structure the test holds late, and most rows are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, KernelOutput, to_list_array
from cytoweave.functions.columns import get_type_ddl
from cytoweave.functions.vectors import is_nonzero_vector, is_finite
from cytoweave.llm.kd_trees import KdTree, squared_box_distances
from cytoweave.operators.ordering import top_n_per_group
from cytoweave.runtime import materialize
from cytoweave.tiles import CogroupSide, map_tiled_cogroups

QUERIES_PER_BATCH = 512
ROUTES_PER_BATCH = 1 << 19
# Far above the rounding error of a product or a squared distance of unit vectors.
ROUNDING_TOLERANCE = 1e-12

_NEIGHBOR_SCHEMA = "probe bigint, query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """How surely neighbours are found, and the sizes that bound a task.

    Attributes:
        n_projections: the dimensions of the index. More sharpen the stopping test but blunt the tree.
        confidence: the least probability with which each true neighbour is found; 1 searches exactly.
        leaf_rows: about how many projected neighbours a query takes in one step.
        tile_rows: about how many rows, and how many queries, a task holds at once.
        max_sample: the top of the tree is fitted on at most this many rows. All rows are indexed.
    """

    n_projections: int = 12
    confidence: float = 0.98
    leaf_rows: int = 128
    tile_rows: int = 8192
    max_sample: int = 200_000
    seed: int = 0


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """For each query, the `k` rows found to have the largest inner product with it, or all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored, whatever their names. The result has
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, which is summed in double precision from the first
    component to the last. Ties go to the smaller id, and no query finds a row with its own id.

    A row takes no part if its id is null, or its vector is null, empty, zero or holds a null or non-finite number.
    Shorter vectors count as padded with zeros. A repeated row is a candidate, or a query, once more. If either table
    has no usable row, neither has the result.
    """
    if k < 1 or not 0 < settings.confidence <= 1:
        raise ValueError("k must be positive, and confidence above 0 and at most 1.")
    rows = materialize(_limit_duplicate_vectors(_filter_valid_vectors(vectors), k))
    probes = materialize(
        _filter_valid_vectors(queries).withColumn(
            "probe", F.monotonically_increasing_id()
        )
    )
    squared = F.aggregate(
        "vec", F.lit(0.0), lambda total, number: total + F.pow(number, 2)
    )
    n_rows, width, longest = rows.agg(
        F.count("*"), F.max(F.size("vec")), F.sqrt(F.max(squared))
    ).first()
    space = _Projection.draw(width or 1, longest or 1.0, settings)
    rows, probes = (_resize_vectors(side, width or 1) for side in (rows, probes))
    top = _fit_top_level_tree(rows, n_rows, space, settings)
    rows = rows.withColumn(
        "tile",
        _apply_vector_udf("bigint", lambda vecs: top.leaf_of(space.of_rows(vecs))),
    )

    def search(visits: DataFrame) -> DataFrame:
        kernel = partial(_search_tile, space=space, k=k, leaf_rows=settings.leaf_rows)
        most = 2 * settings.tile_rows
        return map_tiled_cogroups(
            CogroupSide(visits, "probe", most),
            CogroupSide(rows, "vec_id", most),
            ["tile"],
            kernel,
            _NEIGHBOR_SCHEMA,
        )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["probe"], [F.desc("score"), "vec_id"], k)

    home = _apply_vector_udf("bigint", lambda vecs: top.leaf_of(space.of_queries(vecs)))
    at_home = materialize(
        best(search(probes.withColumns({"tile": home, "to_beat": F.lit(-math.inf)})))
    )
    bars = at_home.filter(F.col("rank") == k).select(
        "probe", F.col("score").alias("to_beat")
    )
    probes = probes.join(bars, "probe", "left").fillna(-math.inf, "to_beat")
    open_tiles = _apply_vector_udf(
        "array<bigint>", partial(_find_tiles_to_probe, top=top, space=space), "to_beat"
    )
    away = search(
        materialize(probes.withColumn("tile", open_tiles)).withColumn(
            "tile", F.explode("tile")
        )
    )
    return best(away.unionByName(at_home.drop("rank"))).select(
        "query_id", "rank", "vec_id", "score"
    )


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value below which a sum of `freedom` squared standard normal numbers stays with `probability`."""

    def cumulative(value: float) -> float:
        powers = (freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if cumulative(middle) < probability else (low, middle)
        )
    return high


class _Projection(NamedTuple):
    """Maps vectors onto the unit sphere with one more dimension, and from there along Gaussian ``directions``."""

    directions: np.ndarray
    longest: float
    quantile: float

    @classmethod
    def draw(cls, width: int, longest: float, settings: SearchSettings) -> _Projection:
        directions = np.random.default_rng(settings.seed).normal(
            size=(width + 1, settings.n_projections)
        )
        return cls(
            directions,
            longest,
            chi_square_quantile(settings.confidence, settings.n_projections),
        )

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, rest]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this sums alike in every batch, so a query on a border always has the same home.
        return np.einsum(
            "ij,jk->ik", vectors / _l2_norms(vectors)[:, None], self.directions[:-1]
        )

    def reach(self, scores: np.ndarray, query_lengths: np.ndarray) -> np.ndarray:
        """The stopping test: the squared projected distance beyond which a row is unlikely to reach a score."""
        return self.quantile * (
            np.maximum(2 - 2 * scores / (query_lengths * self.longest), 0)
            + ROUNDING_TOLERANCE
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, with 1 for a query that is zero in all dimensions of the rows."""
    lengths = np.linalg.norm(vectors, axis=1)
    return np.where(lengths > 0, lengths, 1.0)


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    vec = F.col("embedding").cast(
        "array<float>"
        if get_type_ddl(table, "embedding") == "array<float>"
        else "array<double>"
    )
    rows = table.select(F.col("vec_id").cast("long"), vec.alias("vec"))
    return rows.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vec", is_finite)
        & is_nonzero_vector(F.col("vec"))
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Equal vectors tie, so only their `k` least ids, and one more for a query among these, can be in any result."""
    place = F.dense_rank().over(Window.partitionBy("vec").orderBy("vec_id"))
    return rows.withColumn("place", place).filter(F.col("place") <= k + 1).drop("place")


def _resize_vectors(rows: DataFrame, width: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0), width).cast(get_type_ddl(rows, "vec"))
    resized = F.when(F.size("vec") == width, F.col("vec")).otherwise(
        F.slice(F.concat("vec", zeros), 1, width)
    )
    return rows.withColumn("vec", resized)


def _apply_vector_udf(kind: str, function, *further: str) -> Column:
    """A column that `function` computes from batches of ``vec``, as a matrix of doubles, and of `further` columns."""

    @F.arrow_udf(kind)
    def apply(columns: pa.Array) -> pa.Array:
        vectors, *others = columns.flatten()
        matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
        return pa.array(function(matrix, *(other.to_numpy() for other in others)))

    return apply(F.struct("vec", *further))


def _fit_top_level_tree(
    rows: DataFrame, n_rows: int, space: _Projection, settings: SearchSettings
) -> KdTree:
    """Fitted on the projections of about 64 rows per tile, drawn by hash. If that is too many, tiles grow."""
    n_tiles = min(n_rows / settings.tile_rows, settings.max_sample / 64)
    size = settings.n_projections
    drawn = rows.filter(
        F.pmod(F.xxhash64("vec_id", "vec"), F.lit(max(n_rows, 1))) < 64 * n_tiles
    )
    projected = _apply_vector_udf(
        "array<double>",
        lambda vecs: to_list_array(
            space.of_rows(vecs).ravel(), np.full(len(vecs), size)
        ),
    )
    sample = (
        drawn.select(projected).limit(settings.max_sample).toArrow()[0].combine_chunks()
    )
    return KdTree.fit(
        sample.flatten().to_numpy().astype(np.float32).reshape(-1, size), n_tiles
    )


def _find_tiles_to_probe(
    vectors: np.ndarray, to_beat: np.ndarray, top: KdTree, space: _Projection
) -> pa.Array:
    """The tiles, other than its own, for which each query's stopping test does not hold yet."""
    at = space.of_queries(vectors)
    reach = space.reach(to_beat, _l2_norms(vectors))
    lists = []
    step = max(1, ROUTES_PER_BATCH >> top.depth)
    for part in (slice(start, start + step) for start in range(0, len(at), step)):
        rows, tiles = top.leaves_within(at[part], reach[part])
        away = tiles != top.leaf_of(at[part])[rows]
        lists.append(
            to_list_array(tiles[away], np.bincount(rows[away], minlength=len(at[part])))
        )
    return pa.concat_arrays(lists)


class _Leaf(NamedTuple):
    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    projected: np.ndarray


def _search_tile(
    queries: Columns, tile: Columns, space: _Projection, k: int, leaf_rows: int
) -> KernelOutput:
    if len(tile.vec_id) == 0:
        return
    vectors = tile.vec.astype(float)
    leaves = list(_build_leaves(tile.vec_id, vectors, space, leaf_rows))
    components = np.ascontiguousarray(vectors.T)
    for part in (
        slice(start, start + QUERIES_PER_BATCH)
        for start in range(0, len(queries.probe), QUERIES_PER_BATCH)
    ):
        asked = queries.vec[part].astype(float)
        own_ids = queries.vec_id[part]
        askers, rows = _find_top_k_candidates(
            asked, own_ids, queries.to_beat[part], leaves, space, k
        )
        scores = np.zeros(len(rows))
        for of_queries, of_rows in zip(asked.T, components):
            scores += of_queries[askers] * of_rows[rows]
        order = np.lexsort((tile.vec_id[rows], -scores, askers))
        kept = order[
            np.arange(len(order)) - np.searchsorted(askers[order], askers[order]) < k
        ]
        yield {
            "probe": queries.probe[part][askers[kept]],
            "query_id": own_ids[askers[kept]],
            "vec_id": tile.vec_id[rows[kept]],
            "score": scores[kept],
        }


def _build_leaves(
    ids: np.ndarray, vectors: np.ndarray, space: _Projection, leaf_rows: int
) -> Iterator[_Leaf]:
    projected = space.of_rows(vectors)
    leaf_of = KdTree.fit(projected, len(ids) / leaf_rows).leaf_of(projected)
    order = np.argsort(leaf_of)
    for rows in np.split(order, np.flatnonzero(np.diff(leaf_of[order])) + 1):
        yield _Leaf(rows, ids[rows], vectors[rows], projected[rows])


def _find_top_k_candidates(
    asked: np.ndarray,
    own_ids: np.ndarray,
    to_beat: np.ndarray,
    leaves: list[_Leaf],
    space: _Projection,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a query and a verified row that, up to rounding, is among its `k` best.

    Each query takes the leaves from near to far, in waves of 1, 3, 12 and so on, so that all queries that reach a leaf
    in one wave verify it by one matrix product. Every better row shortens the reach, until no leaf is within it.
    """
    at = space.of_queries(asked)
    lengths = _l2_norms(asked)
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    gaps = np.array(
        [
            squared_box_distances(
                at, leaf.projected.min(axis=0), leaf.projected.max(axis=0)
            )
            for leaf in leaves
        ]
    )
    waves = np.ceil(
        np.log2(gaps.argsort(axis=0, kind="stable").argsort(axis=0) + 1) / 2
    )
    best = np.repeat(to_beat[:, None], k, axis=1)
    slack = ROUNDING_TOLERANCE * lengths * space.longest
    for wave in np.unique(waves):
        for leaf, gap, turn in zip(leaves, gaps, waves):
            reach = space.reach(best[:, 0], lengths)
            going = np.flatnonzero((turn == wave) & (gap <= reach))
            if len(going) == 0:
                continue
            beyond = (
                np.square(leaf.projected).sum(axis=1) - 2 * at[going] @ leaf.projected.T
            )
            near = beyond <= (reach[going] - np.square(at[going]).sum(axis=1))[:, None]
            met = near.any(axis=1)
            going, near = going[met], near[met] & (
                own_ids[going[met], None] != leaf.ids
            )
            scores = asked[going] @ leaf.vectors.T
            good = near & (scores >= (best[going, 0] - slack[going])[:, None])
            askers, rows = np.divmod(np.flatnonzero(good), len(leaf.ids))
            found.append((going[askers], leaf.rows[rows], scores[askers, rows]))
            gained = good.any(axis=1)
            merged = np.hstack(
                [best[going[gained]], np.where(good[gained], scores[gained], -np.inf)]
            )
            best[going[gained]] = np.partition(merged, -k, axis=1)[:, -k:]
    askers, rows, scores = map(np.concatenate, zip(*found))
    still_good = scores >= (best[:, 0] - slack)[askers]
    return askers[still_good], rows[still_good]
