"""Approximate nearest-neighbour search that scans a few thousand points per query instead of a whole cell type.

Points are partitioned into short *inverted lists* by the centres of a k-means tree. Each query descends the tree
through its few nearest centres, probes only the lists it reaches, and ranks their points by exact distance.

A fixed probe count keeps the cost linear, but recall drops as a cell type grows. At build time, an exact search on a
sample of each unit therefore measures the probe rank of the lists that contain the true neighbours. Units that would
miss the target recall get more probes: a few if the variance is concentrated in a few directions, many for noisy data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, KernelOutput, map_cogroups
from cytoweave.functions.columns import each_below, get_schema_ddl
from cytoweave.operators.neighbors import (
    BUCKET_KEY,
    PointIndex,
    TilingConfig,
    choose_children,
    merge_neighbor_lists,
    explode_neighbors,
)
from cytoweave.operators.panels import search_in_panels
from cytoweave.runtime import Lookup, materialize

TILE_PROBES = 65_536
MAX_TRAVELLING_QUERIES = 4096
ROUTING_BATCH_SIZE = 1024

_PROBE_ORDER = ("apart", "bucket")


@dataclass(frozen=True)
class InvertedListsBuilder:
    """Callable that builds an `InvertedLists` index from a DataFrame of points.

    Attributes:
        recall: the fraction of the sample's true neighbours that the probed lists must contain; 0 skips calibration.
        min_probes: the lower bound on each unit's probe limit.
        n_sample, n_neighbors: the approximate sample size per unit and the neighbour count used for calibration.
        tiling: the tiling configuration; ``bucket_points`` is the target size of an inverted list.
    """

    recall: float = 0.95
    min_probes: int = 16
    n_sample: int = 200
    n_neighbors: int = 30
    tiling: TilingConfig = TilingConfig(bucket_points=128, tile_points=512)

    def __call__(self, points: DataFrame) -> InvertedLists:
        tree = PointIndex(points, self.tiling)
        probes = tree.unit_sizes.table.select(
            "unit", F.lit(self.min_probes).alias("n_probes")
        )
        if self.recall and tree.levels:
            probes = (
                probes.union(self._needed_probes(tree))
                .groupBy("unit")
                .agg(F.max("n_probes").alias("n_probes"))
            )
        return InvertedLists(tree.located, self.tiling, tree.levels, probes)

    def _needed_probes(self, tree: PointIndex) -> DataFrame:
        """Estimate each unit's probe count as the `recall` quantile of the probe ranks of its true neighbours' lists."""
        unit_stats = tree.located.groupBy("unit").agg(
            F.count("*").alias("size"), F.min("cell_id").alias("origin")
        )
        sample_hash = F.pmod(
            F.xxhash64(F.try_subtract("cell_id", "origin"), "size"), F.col("size")
        )
        sample = materialize(
            Lookup(unit_stats, ["unit"])
            .attach(tree.located)
            .filter(sample_hash < self.n_sample)
        )
        exact_lists, visits = tree.search_with_visits(self.n_neighbors, sample)
        probe_window = Window.partitionBy("unit", "cell_id").orderBy(*_PROBE_ORDER)
        probe_ranks = visits.select(
            "unit",
            "cell_id",
            "bucket",
            F.row_number().over(probe_window).alias("place"),
        )
        assignments = tree.located.select(
            "unit", F.col("cell_id").alias("neighbor_id"), "bucket"
        )
        neighbor_ranks = (
            explode_neighbors(exact_lists)
            .join(assignments, ["unit", "neighbor_id"])
            .join(probe_ranks, ["unit", "cell_id", "bucket"])
        )
        return neighbor_ranks.groupBy("unit").agg(
            F.ceil(F.percentile("place", self.recall)).cast("int")
        )


class InvertedLists(PointIndex):
    """A `PointIndex` whose `search` scans a query's home bucket and at most ``n_probes`` buckets of its unit.

    Neighbour lists are still full length, with exact distances. Results don't depend on row order or other queries.
    """

    def __init__(
        self,
        located: DataFrame,
        tiling: TilingConfig,
        levels: Sequence[DataFrame],
        probes: DataFrame,
    ) -> None:
        super().__init__(located, tiling, levels=levels)
        self.probes = Lookup(probes, ["unit"])

    def tables(self) -> dict[str, DataFrame]:
        return super().tables() | {"probes": self.probes.table}

    def holding(self, located: DataFrame) -> InvertedLists:
        return InvertedLists(located, self.tiling, self.levels, self.probes.table)

    def search(self, k: int, queries: DataFrame | None = None) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        In units with few queries, the queries are shuffled to the lists they probe. Units with many queries use
        `search_in_panels` instead, which gives the same result.
        """
        members = self._members(k)
        assigned_queries, sizes, home_results = self._search_at_home(
            queries, members, k
        )
        if not self.levels:
            return home_results
        outbound = self._leaving(assigned_queries, home_results, k)
        size_stats = sizes.extent("n_points")
        if size_stats.most <= MAX_TRAVELLING_QUERIES:
            return self._search_away(outbound, sizes, members, k)[0]
        query_counts = sizes.table.selectExpr("unit", "n_points AS n_asking")
        hot_units = Lookup(
            query_counts.filter(F.col("n_asking") > MAX_TRAVELLING_QUERIES), ["unit"]
        )
        hot_queries, points, buckets = self._with_visits(outbound, hot_units, k), *map(
            hot_units.attach, (members, self.sizes.table)
        )
        results, n_lanes = search_in_panels(
            hot_queries,
            hot_units.extent("n_asking").total,
            points,
            buckets,
            k,
            hot_units.table,
        )
        results = results if n_lanes == 1 else merge_neighbor_lists(results, k)
        if size_stats.least > MAX_TRAVELLING_QUERIES:
            return results
        remaining_queries = (
            hot_units.attach(outbound, "left")
            .filter("n_asking IS NULL")
            .drop("n_asking")
        )
        return results.unionByName(
            self._search_away(remaining_queries, sizes, members, k)[0]
        )

    def _with_visits(self, outbound: DataFrame, hot_units: Lookup, k: int) -> DataFrame:
        """Return one row per query in `hot_units`, with a ``visits`` map keyed by the lists to probe."""
        n_cores = outbound.sparkSession.sparkContext.defaultParallelism
        n_queries = F.col("n_asking")
        n_tiles = F.ceil(
            F.greatest(
                n_queries / TILE_PROBES,
                F.least(n_queries / ROUTING_BATCH_SIZE, F.lit(n_cores)),
            )
        )
        tile = F.pmod(F.xxhash64("cell_id"), n_tiles).alias("tile")
        hot_queries = hot_units.attach(self._with_probes(outbound, k))
        hot_queries = hot_queries.select(
            "unit", tile, "cell_id", "vec", "radius", "home", "n_probes"
        )
        levels = (
            centres.withColumn("level", F.lit(level))
            for level, centres in enumerate(self.levels)
        )
        tree = hot_units.attach(reduce(DataFrame.unionByName, levels)).withColumn(
            "tile", each_below(n_tiles)
        )
        kernel = partial(
            _select_probe_lists, gaps=self._gaps, fanout=self.tiling.fanout
        )
        schema = "cell_id bigint, vec array<double>, radius double, visits map<bigint, boolean>"
        return map_cogroups(hot_queries, tree, ["unit", "tile"], kernel, schema)

    def _search_from_root(self, probes: DataFrame, sizes: Lookup, k: int) -> DataFrame:
        return self._scan(*self._visits(probes, sizes, k), self._members(k), k)

    def _visits(
        self, queries: DataFrame, sizes: Lookup, k: int
    ) -> tuple[DataFrame, Lookup]:
        return super()._visits(self._with_probes(queries, k), sizes, k)

    def _with_probes(self, queries: DataFrame, k: int) -> DataFrame:
        # Inverted lists are never empty, so k probes are enough when the home list has fewer than k neighbours.
        probe_limit = F.greatest("n_probes", F.when(F.col("radius") == float("inf"), k))
        return self.probes.attach(queries).withColumn("n_probes", probe_limit)

    def _descend(self, probes: DataFrame, level: int, sizes: Lookup) -> DataFrame:
        """Descend one tree level. Below the root, select each query's nearest children across all its parent nodes.

        All rows of a query are cogrouped with those children in one tile, so the many rejected candidates are never
        emitted as rows.
        """
        if level == 0 or "n_probes" not in probes.columns:
            return super()._descend(probes, level, sizes)
        n_tiles = sizes.table.groupBy("unit").agg(
            F.ceil(F.sum("n_points") / TILE_PROBES).alias("n_tiles")
        )
        tiled = Lookup(n_tiles, ["unit"]).attach(probes)
        tiled = tiled.select(
            *probes.columns,
            F.pmod(F.xxhash64("cell_id"), F.col("n_tiles")).alias("tile"),
        )
        centres = (
            tiled.select(*BUCKET_KEY, "tile")
            .distinct()
            .join(self.levels[level], list(BUCKET_KEY))
        )
        kernel = partial(
            _find_nearest_children, gaps=self._gaps, fanout=self.tiling.fanout
        )
        schema = get_schema_ddl(
            probes, [name for name in probes.columns if name != "unit"]
        )
        return map_cogroups(tiled, centres, ["unit", "tile"], kernel, schema).drop(
            "tile"
        )


def _find_nearest_children(
    probes: Columns, centres: Columns, gaps: Callable, fanout: int
) -> KernelOutput:
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for parent in np.unique(centres.bucket):
        rows, is_child = (
            np.flatnonzero(probes.bucket == parent),
            centres.bucket == parent,
        )
        parent_probes = Columns(
            row=rows,
            vec=probes.vec[rows],
            radius=probes.radius[rows],
            n_probes=probes.n_probes[rows],
        )
        for chosen in choose_children(
            parent_probes,
            Columns(child=centres.child[is_child], vec=centres.vec[is_child]),
            gaps,
        ):
            candidates.append(
                (chosen["row"], parent * fanout + chosen["child"], chosen["apart"])
            )
    rows, buckets, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((buckets, distances, probes.cell_id[rows]))
    cell_ids = probes.cell_id[rows[order]]
    selected = order[
        np.arange(len(order)) - np.searchsorted(cell_ids, cell_ids)
        < probes.n_probes[rows[order]]
    ]
    selected_probes = {
        name: column[rows[selected]] for name, column in vars(probes).items()
    }
    yield {**selected_probes, "bucket": buckets[selected], "apart": distances[selected]}


def _select_probe_lists(
    queries: Columns, tree: Columns, gaps: Callable, fanout: int
) -> KernelOutput:
    """Route queries down the tree in batches. ``visits`` maps each list to whether it is the query's home list."""
    levels = [_take_rows(tree, tree.level == level) for level in np.unique(tree.level)]
    for start in range(0, len(queries.cell_id), ROUTING_BATCH_SIZE):
        batch = _take_rows(queries, slice(start, start + ROUTING_BATCH_SIZE))
        rows = np.arange(len(batch.cell_id))
        probes = Columns(
            cell_id=rows,
            bucket=0 * rows,
            vec=batch.vec,
            radius=batch.radius,
            n_probes=batch.n_probes,
        )
        for centres in levels:
            probes = Columns(
                **next(_find_nearest_children(probes, centres, gaps, fanout))
            )
        not_home = probes.bucket != batch.home[probes.cell_id]
        query_rows = np.append(rows, probes.cell_id[not_home])
        buckets = np.append(batch.home, probes.bucket[not_home])
        order = np.argsort(query_rows)
        offsets = np.append(0, np.cumsum(np.bincount(query_rows))).astype(np.int32)
        yield {
            **vars(batch),
            "visits": pa.MapArray.from_arrays(
                offsets, buckets[order], order < len(rows)
            ),
        }


def _take_rows(columns: Columns, rows: np.ndarray | slice) -> Columns:
    return Columns(**{name: column[rows] for name, column in vars(columns).items()})


def restore_index(tables: Mapping[str, DataFrame]) -> PointIndex:
    """Restore an exact or approximate index from its `PointIndex.tables`, without reassigning or searching points."""
    config = tables["shape"].first().asDict()
    levels = [tables[f"centres_{level}"] for level in range(config.pop("n_levels"))]
    if "probes" in tables:
        return InvertedLists(
            tables["points"], TilingConfig(**config), levels, tables["probes"]
        )
    return PointIndex(tables["points"], TilingConfig(**config), levels=levels)


def compute_search_recall(
    results: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ("unit",)
) -> DataFrame:
    """Return ``n_cells`` and ``recall`` per group: the fraction of `ground_truth` neighbours matched by `results`.

    Any neighbour within the distance of a query's farthest true neighbour is a match, so ties don't affect recall.
    """
    thresholds = ground_truth.withColumns(
        {"n_true": F.size("distances"), "limit": F.array_max("distances")}
    )
    joined = thresholds.drop("neighbors", "distances").join(
        results, ["unit", "cell_id"], "left"
    )
    n_matched = F.size(
        F.filter(
            F.coalesce("distances", F.array()),
            lambda distance: distance <= F.col("limit"),
        )
    )
    recall = F.sum(n_matched) / F.sum("n_true")
    return joined.groupBy(*by).agg(
        F.count("*").alias("n_cells"), recall.alias("recall")
    )
