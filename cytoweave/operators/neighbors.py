"""Nearest-neighbour search as a join between bounded tiles of points.

*Points* are rows of ``unit``, ``cell_id`` and ``vec``; only points of the same unit can be neighbours. A large unit is
partitioned into buckets by hierarchical k-means and searched with `panels`, which prunes distant buckets; a small unit
is searched with `leaves`, which prunes distant leaves. Pruning never discards a true neighbour, so the result is exact
at every size. Little can be pruned when the data has no cluster structure; `inverted_lists` and `neighbor_descent` are
the approximate alternatives, whose queries probe only a few buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import (
    Columns,
    KernelOutput,
    map_cogroups,
    map_groups,
    to_list_array,
)
from cytoweave.functions.columns import each_below, long_zero
from cytoweave.functions.vectors import is_valid_vector
from cytoweave.operators.leaves import find_candidate_pairs, squared_distances
from cytoweave.operators.ordering import top_n_per_group
from cytoweave.operators.panels import (
    top_k_per_row,
    compute_pair_distances,
    search_in_panels,
)
from cytoweave.runtime import Lookup, checkpoint, materialize

BUCKET_KEY = ("unit", "bucket")
SAMPLE_PER_CENTRE = 64
MAX_TILE_GROWTH = 8

NeighborSearch = Callable[[DataFrame, int], DataFrame]
SiteSearch = Callable[[DataFrame, DataFrame, int], DataFrame]
NEIGHBOR_LIST_SCHEMA = (
    "cell_id bigint, neighbors array<bigint>, distances array<double>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Size limits that bound the work and memory of one task.

    Attributes:
        bucket_points: target average number of points per bucket.
        fanout: maximum number of child buckets a bucket is split into at each level.
        tile_points: number of points a task searches at once; a unit up to this size is not partitioned.
        tile_queries: number of queries per tile; grows up to `MAX_TILE_GROWTH` times if all cores stay busy.
        kmeans_steps: number of k-means iterations after random initialisation.
    """

    bucket_points: int = 1024
    fanout: int = 256
    tile_points: int = 8192
    tile_queries: int = 1024
    kmeans_steps: int = 12


def to_points(cells: DataFrame, column: str, length: int) -> DataFrame:
    """Convert cells to points of unit 0, keeping those whose array column has exactly `length` finite values."""
    valid_cells = cells.filter(is_valid_vector(F.col(column), length))
    vec = F.col(column).cast("array<double>")
    return valid_cells.select(long_zero().alias("unit"), "cell_id", vec.alias("vec"))


class PointIndex:
    """A k-means tree that buckets nearby points. `points` is read several times, so it should be cheap or materialised.

    A unit's buckets depend only on its own points and on `seed`, which may be an expression on ``unit``. When the
    `levels` of an existing index are passed, `points` must be its ``located`` points, and the tree is not rebuilt.

    Attributes:
        located: the points with their assigned ``bucket``.
        levels: for each level of the tree, the centre ``vec`` of every ``child`` of every parent ``bucket``.
    """

    def __init__(
        self,
        points: DataFrame,
        tiling: TilingConfig = TilingConfig(),
        seed: Column | int = 0,
        levels: Sequence[DataFrame] | None = None,
    ) -> None:
        self.tiling = tiling
        self.located = points
        self.levels = list(levels or ())
        if levels is None:
            self._divide(F.lit(seed))

    @property
    def points(self) -> DataFrame:
        return self.located.drop("bucket")

    @cached_property
    def sizes(self) -> Lookup:
        """``n_points`` per unit and bucket."""
        return _count_bucket_sizes(self.located)

    @cached_property
    def unit_sizes(self) -> Lookup:
        """``n_points`` per unit, all in bucket 0."""
        return (
            _count_bucket_sizes(_assign_root_bucket(self.located))
            if self.levels
            else self.sizes
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables needed to persist the index; see `cytoweave.operators.inverted_lists.restore_index`."""
        params = asdict(self.tiling) | {"n_levels": len(self.levels)}
        shape = self.located.sparkSession.range(1).select(
            [F.lit(value).alias(name) for name, value in params.items()]
        )
        centres = {f"centres_{level}": table for level, table in enumerate(self.levels)}
        return {"shape": shape, "points": self.located, **centres}

    def locate(self, points: DataFrame) -> DataFrame:
        """Assign a ``bucket`` to new points of the indexed units."""
        at_root = _assign_root_bucket(points)
        return self._route(at_root, _count_bucket_sizes(at_root))[0]

    def holding(self, located: DataFrame) -> PointIndex:
        """Return an index with the same centres over other points, already bucketed by `locate`."""
        return PointIndex(located, self.tiling, levels=self.levels)

    def search(self, k: int, queries: DataFrame | None = None) -> DataFrame:
        """Find the `k` nearest points of each query, or of each indexed point if `queries` is omitted.

        Returns ``unit``, ``cell_id``, ``neighbors`` and ``distances``, with each list sorted by ascending Euclidean
        distance, then ``cell_id``.
        """
        if not self.levels:
            return self.search_with_visits(k, queries)[0]
        probes = _assign_root_bucket(
            self.located if queries is None else queries
        ).withColumn("radius", F.lit(math.inf))
        return self._search_from_root(
            probes,
            self.unit_sizes if queries is None else _count_bucket_sizes(probes),
            k,
        )

    def search_with_visits(
        self, k: int, queries: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `search` results and every ``bucket`` each query probed, with its centre distance in ``apart``.

        A query first searches its own bucket, which bounds its k-th distance, and is then routed to every other bucket
        whose boundary lies within that distance. This suits a sample of queries, or few probes per query.
        """
        members = self._members(k)
        located_queries, unit_sizes, home_lists = self._search_at_home(
            queries, members, k
        )
        if not self.levels:
            return home_lists, located_queries.withColumn("apart", F.lit(0.0))
        return self._search_away(
            self._leaving(located_queries, home_lists, k), unit_sizes, members, k
        )

    def search_within(self, k: int, queries: DataFrame) -> DataFrame:
        """Find each query's `k` nearest points within its ``radius``, as partial lists for `merge_neighbor_lists`."""
        root = long_zero().alias("bucket")
        centre_distance = F.lit(0.0).alias("apart")
        probes = queries.select(
            "unit", root, "cell_id", "vec", "radius", centre_distance
        )
        return self._search_from_root(probes, _count_bucket_sizes(probes), k)

    def search_own_buckets(self, k: int) -> DataFrame:
        """Find each point's `k` nearest points within its own bucket, as partial lists for `merge_neighbor_lists`."""
        return self._scan(self.located, self.sizes, self._members(k), k)

    def _search_at_home(
        self, queries: DataFrame | None, members: DataFrame, k: int
    ) -> tuple[DataFrame, Lookup, DataFrame]:
        """Search each query's own ``bucket``; return the bucketed queries, their counts per unit and partial lists."""
        if queries is None:
            located_queries = self.located
            unit_sizes = self.unit_sizes
            home_sizes = self.sizes
        else:
            unit_sizes = _count_bucket_sizes(_assign_root_bucket(queries))
            located_queries, home_sizes = self._route(
                _assign_root_bucket(queries), unit_sizes
            )
        return (
            located_queries,
            unit_sizes,
            self._scan(located_queries, home_sizes, members, k),
        )

    @staticmethod
    def _leaving(
        located_queries: DataFrame, home_lists: DataFrame, k: int
    ) -> DataFrame:
        """Materialise the queries and reset them to the root, with their ``home`` bucket, its list and ``radius``."""
        joined = materialize(
            located_queries.join(
                merge_neighbor_lists(home_lists, k), ["unit", "cell_id"], "left"
            )
        )
        radius = F.coalesce(F.get("distances", k - 1), F.lit(math.inf)).alias("radius")
        root = long_zero().alias("bucket")
        home = F.col("bucket").alias("home")
        centre_distance = F.lit(0.0).alias("apart")
        return joined.select(
            "unit",
            root,
            home,
            "cell_id",
            "vec",
            radius,
            centre_distance,
            "neighbors",
            "distances",
        )

    def _search_away(
        self, root_queries: DataFrame, sizes: Lookup, members: DataFrame, k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Search the other buckets for the queries from `_leaving`; return the merged lists and the probed buckets."""
        visits, visit_sizes = self._visits(
            root_queries.drop("neighbors", "distances"), sizes, k
        )
        other_lists = self._scan(
            visits.filter(F.col("bucket") != F.col("home")), visit_sizes, members, k
        )
        return (
            merge_neighbor_lists(
                other_lists.unionByName(root_queries.select(*other_lists.columns)), k
            ),
            visits,
        )

    def _search_from_root(self, probes: DataFrame, sizes: Lookup, k: int) -> DataFrame:
        """Run an exact search for probes at the root, using a single tile for small units and panels for large ones."""
        size_stats = self.unit_sizes.extent("n_points")
        limit = self.tiling.tile_points
        results = []
        large_units = Lookup(
            self.unit_sizes.table.filter(f"n_points > {limit}").selectExpr(
                "unit", "1 AS large"
            ),
            ["unit"],
        )
        if size_stats.least <= limit:
            queries, points = (
                large_units.attach(df, "left").filter("large IS NULL")
                for df in (probes, self.located)
            )
            small_index = PointIndex(
                _assign_root_bucket(points), self.tiling, levels=()
            )
            small_index.sizes = self.unit_sizes
            results.append(
                small_index._scan(queries.drop("large"), sizes, small_index.located, k)
            )
        if size_stats.most > limit:
            queries, points, bucket_sizes = map(
                large_units.attach, (probes, self._members(k), self.sizes.table)
            )
            query_counts = large_units.attach(sizes.table).selectExpr(
                "unit", "n_points AS n_asking"
            )
            n_queries = query_counts.agg(F.sum("n_asking")).first()[0] or 0
            lane_lists, n_lanes = search_in_panels(
                queries, n_queries, points, bucket_sizes, k, query_counts
            )
            results.append(
                lane_lists if n_lanes == 1 else merge_neighbor_lists(lane_lists, k)
            )
        return reduce(DataFrame.unionByName, results)

    def _members(self, k: int) -> DataFrame:
        if self.sizes.extent("n_points").most <= self.tiling.tile_points:
            return self.located
        # Duplicate vectors skew a bucket, and only the k duplicates with the lowest ids can ever be returned.
        with_sizes = self.sizes.attach(self.located)
        is_skewed = F.col("n_points") > self.tiling.tile_points
        skewed, others = (
            with_sizes.filter(condition).select(self.located.columns)
            for condition in (is_skewed, ~is_skewed)
        )
        return others.unionByName(
            materialize(
                top_n_per_group(skewed, [*BUCKET_KEY, "vec"], ["cell_id"], k).drop(
                    "rank"
                )
            )
        )

    def _divide(self, seed: Column) -> None:
        self.located = _assign_root_bucket(self.located)
        tiling = self.tiling
        max_unit_size = self.unit_sizes.extent("n_points").most
        while max_unit_size > max(
            tiling.tile_points, tiling.bucket_points * tiling.fanout ** len(self.levels)
        ):
            level = len(self.levels)
            self.levels.append(checkpoint(self._learn_centres(level, seed)))
            self.located = materialize(self._descend(self.located, level, self.sizes))
            self.sizes = _count_bucket_sizes(self.located)

    def _learn_centres(self, level: int, seed: Column) -> DataFrame:
        """Fit k-means on a bounded sample of each bucket, with one centre if the bucket or its unit is small enough."""
        tiling, size = self.tiling, F.col("n_points")
        units = self.located.groupBy("unit").agg(
            F.count("*").alias("unit_points"), F.min("cell_id").alias("first_id")
        )
        needs_level = F.col("unit_points") > max(
            tiling.tile_points, tiling.bucket_points * tiling.fanout**level
        )
        should_split = (
            needs_level & (size > 2 * tiling.bucket_points) if level else needs_level
        )
        n_centres = F.when(
            should_split,
            F.least(F.ceil(size / tiling.bucket_points), F.lit(tiling.fanout)),
        ).otherwise(1)
        with_sizes = Lookup(units, ["unit"]).attach(self.sizes.attach(self.located))
        with_sizes = with_sizes.withColumns({"n_centres": n_centres, "seed": seed})
        row_hash = F.xxhash64(F.try_subtract("cell_id", "first_id"), "seed")
        sample = with_sizes.filter(
            F.pmod(row_hash, size) < F.col("n_centres") * SAMPLE_PER_CENTRE
        )
        return map_groups(
            sample,
            BUCKET_KEY,
            partial(_kmeans, n_steps=tiling.kmeans_steps),
            "child int, vec array<double>",
        )

    def _visits(
        self, queries: DataFrame, sizes: Lookup, k: int
    ) -> tuple[DataFrame, Lookup]:
        """Route queries with a ``radius`` to the buckets they must probe for their `k` nearest points."""
        return self._route(queries, sizes)

    def _route(self, probes: DataFrame, sizes: Lookup) -> tuple[DataFrame, Lookup]:
        """Route probes from the root of the tree to its leaf buckets and count them per bucket."""
        for level in range(len(self.levels)):
            probes = materialize(self._descend(probes, level, sizes))
            sizes = _count_bucket_sizes(probes)
        return probes, sizes

    @staticmethod
    def _gaps(vectors: np.ndarray, centres: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's squared distance to each centre, and a lower bound on its distance to that bucket.

        A bucket lies entirely beyond the hyperplane that bisects its centre and the vector's nearest centre.
        """
        squared, tolerance = squared_distances(vectors, centres.vec)
        separation = np.linalg.norm(centres.vec[:, None] - centres.vec, axis=2)[
            squared.argmin(axis=1)
        ]
        excess = squared - squared.min(axis=1, keepdims=True) - tolerance[:, None]
        return squared, np.divide(
            excess, 2 * separation, out=np.zeros_like(excess), where=separation > 0
        )

    def _centres(self, level: int) -> DataFrame:
        """Return a level's centres with the columns that `_gaps` requires."""
        return self.levels[level]

    def _descend(self, probes: DataFrame, level: int, sizes: Lookup) -> DataFrame:
        """Route probes one level down: to the nearest centre, or to every bucket within ``radius`` if they have one."""
        n_tiles = F.ceil(F.col("n_points") / (4 * self.tiling.tile_queries))
        passthrough_fields = [
            field for field in probes.schema if field.name not in BUCKET_KEY
        ]
        schema = ", ".join(
            [
                "child int",
                *(
                    f"{field.name} {field.dataType.simpleString()}"
                    for field in passthrough_fields
                ),
            ]
        )
        left = sizes.attach(probes).withColumn("tile", _tile_id(n_tiles))
        right = sizes.attach(self._centres(level)).withColumn(
            "tile", each_below(n_tiles)
        )
        routed = map_cogroups(
            left,
            right,
            [*BUCKET_KEY, "tile"],
            partial(choose_children, gaps=self._gaps),
            schema,
        )
        return routed.withColumn(
            "bucket", F.col("bucket") * self.tiling.fanout + F.col("child")
        ).drop("child", "tile")

    def _scan(
        self, probes: DataFrame, sizes: Lookup, members: DataFrame, k: int
    ) -> DataFrame:
        """Compare each bucket's probes and members. An oversized side is salted into tiles and the other replicated."""
        queries_per_task = sizes.extent("n_points").total // (
            2 * probes.sparkSession.sparkContext.defaultParallelism
        )
        tile_queries = min(
            max(queries_per_task, self.tiling.tile_queries),
            MAX_TILE_GROWTH * self.tiling.tile_queries,
        )

        def assign_tiles(
            df: DataFrame, member_tile: Callable, probe_tile: Callable
        ) -> DataFrame:
            df = self.sizes.attach(df)
            df = df.withColumn(
                "member_tile",
                member_tile(F.ceil(F.col("n_points") / self.tiling.tile_points)),
            )
            df = sizes.attach(df.drop("n_points"))
            df = df.withColumn(
                "probe_tile", probe_tile(F.ceil(F.col("n_points") / tile_queries))
            )
            return df.drop("n_points")

        left = assign_tiles(probes, each_below, _tile_id)
        right = assign_tiles(members, _tile_id, each_below)
        lists = map_cogroups(
            left,
            right,
            [*BUCKET_KEY, "member_tile", "probe_tile"],
            partial(nearest_in_tile, k=k),
            NEIGHBOR_LIST_SCHEMA,
        )
        return lists.drop("bucket", "member_tile", "probe_tile")


def build_neighbor_lists(
    points: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """List each point followed by its `k` - 1 nearest neighbours, even if some of them have the same coordinates."""
    return with_self_first(PointIndex(points, tiling).search(k))


def nearest_sites(
    points: DataFrame, sites: DataFrame, k: int, queries: DataFrame | None = None
) -> DataFrame:
    """For each point, or each of `queries`, find the `k` nearest points whose unit and id appear in `sites`."""
    index = PointIndex(points.join(sites, ["unit", "cell_id"], "left_semi"))
    return index.search(k, points if queries is None else queries)


def with_self_first(lists: DataFrame) -> DataFrame:
    """Put each point first in its own list, even if duplicate points with lower ids had displaced it."""
    others = F.array_remove("neighbors", F.col("cell_id"))
    return lists.withColumn(
        "neighbors",
        F.slice(F.array_prepend(others, F.col("cell_id")), 1, F.size("distances")),
    )


def truncate_neighbors(lists: DataFrame, k: int) -> DataFrame:
    """Truncate neighbour lists to their first `k` entries."""
    return lists.withColumns(
        {name: F.slice(name, 1, k) for name in ("neighbors", "distances")}
    )


def explode_neighbors(lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per entry, with a 1-based ``rank``, ``neighbor_id`` and ``distance``."""
    exploded = lists.select(
        "unit",
        "cell_id",
        F.posexplode(F.arrays_zip("neighbors", "distances")).alias("at", "entry"),
    )
    return exploded.select(
        "unit",
        "cell_id",
        (F.col("at") + 1).alias("rank"),
        F.col("entry.neighbors").alias("neighbor_id"),
        F.col("entry.distances").alias("distance"),
    )


def _assign_root_bucket(points: DataFrame) -> DataFrame:
    return points.select("unit", long_zero().alias("bucket"), "cell_id", "vec")


def _count_bucket_sizes(points: DataFrame) -> Lookup:
    return Lookup(
        points.groupBy(*BUCKET_KEY).agg(F.count("*").alias("n_points")), BUCKET_KEY
    )


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("cell_id", "bucket"), n_tiles)


def merge_neighbor_lists(lists: DataFrame, k: int) -> DataFrame:
    """Merge and deduplicate each query's partial neighbour lists. Duplicate pairs must have identical distances."""
    entries = F.flatten(F.collect_list(F.arrays_zip("distances", "neighbors")))
    merged = lists.groupBy("unit", "cell_id").agg(F.sort_array(entries).alias("all"))
    distinct = F.filter("all", lambda entry, i: ~entry.eqNullSafe(F.get("all", i - 1)))
    top_k = merged.select("unit", "cell_id", F.slice(distinct, 1, k).alias("best"))
    return top_k.select("unit", "cell_id", "best.neighbors", "best.distances")


def _kmeans(sample: Columns, n_steps: int) -> KernelOutput:
    points = np.unique(sample.vec, axis=0)
    n_centres = min(sample.n_centres[0], len(points))
    centres = points[
        np.random.default_rng(sample.seed[0]).choice(
            len(points), n_centres, replace=False
        )
    ]
    for _ in range(n_steps):
        labels = squared_distances(points, centres)[0].argmin(axis=1)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    # Drop centres with no assigned points, which would produce empty buckets.
    centres = centres[np.unique(squared_distances(points, centres)[0].argmin(axis=1))]
    yield {"child": np.arange(len(centres)), "vec": centres}


def choose_children(probes: Columns, centres: Columns, gaps: Callable) -> KernelOutput:
    """Assign each probe to its nearest ``child``, or to those within its ``radius``, up to ``n_probes`` of them."""
    if len(centres.child) == 0:
        return
    order = np.argsort(centres.child)
    distances, lower_bounds = gaps(
        probes.vec,
        Columns(**{name: column[order] for name, column in vars(centres).items()}),
    )
    rows, children = np.arange(len(distances)), distances.argmin(axis=1)
    if hasattr(probes, "radius"):
        selected = lower_bounds <= probes.radius[:, None]
        if hasattr(probes, "n_probes"):
            selected &= (
                np.where(selected, distances, np.inf).argsort(kind="stable").argsort()
                < probes.n_probes[:, None]
            )
        rows, children = np.nonzero(selected)
    routed = {name: column[rows] for name, column in vars(probes).items()}
    yield {**routed, "child": children, "apart": distances[rows, children]}


def nearest_in_tile(probes: Columns, members: Columns, k: int) -> KernelOutput:
    """Find each probe's `k` nearest members in one tile.

    Candidates are prefiltered with matrix products; their distances are then summed one coordinate at a time so that
    ties are exact.
    """
    if len(members.cell_id) == 0:
        return
    radii = getattr(probes, "radius", np.full(len(probes.cell_id), np.inf))
    rows, columns = find_candidate_pairs(probes.vec, radii, members.vec, k)
    ids = members.cell_id[columns]
    distances = compute_pair_distances(probes.vec, members.vec, rows, columns)
    top_k = top_k_per_row(rows, ids, distances, k)
    matched_rows, lengths = np.unique(rows[top_k], return_counts=True)
    yield {
        "cell_id": probes.cell_id[matched_rows],
        "neighbors": to_list_array(ids[top_k], lengths),
        "distances": to_list_array(distances[top_k], lengths),
    }
