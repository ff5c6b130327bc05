"""Build weighted graphs from neighbour lists: shared nearest neighbour (SNN) for clustering, fuzzy for layouts."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import KernelOutput, map_batches, to_list_array
from cytoweave.functions.columns import each_below
from cytoweave.runtime import Lookup, attach, materialize, task_count

MIN_OVERLAP = 1 / 15
CHOOSERS_PER_ROW = 512
DUPLICATE_SHARDS = 64
ZERO_DISTANCE_TOLERANCE = 1e-9
BISECTION_STEPS = 56


class CellGraph(NamedTuple):
    """Weighted ``edges`` between vertices, and a mapping from cell to ``vertex``. Most cells are their own vertex."""

    vertex_of: DataFrame
    edges: DataFrame

    def unfolded(self) -> DataFrame:
        """Expand to cell-level edges with ``src`` < ``dst``. Output is quadratic in the number of duplicate cells."""
        return _expand_to_cell_edges(self.edges, self.vertex_of).selectExpr(
            "unit", "src", "dst", "weight / n_pairs AS weight"
        )


def shared_neighbor_edges(
    lists: DataFrame, min_weight: float = MIN_OVERLAP
) -> DataFrame:
    """Return every pair ``src`` < ``dst`` whose neighbour sets have a Jaccard ``weight`` of at least `min_weight`.

    Only cells that share a neighbour are candidates. The reverse neighbours of a hub are salted across several rows,
    and candidates are shuffled by ``src`` as packed arrays. Each task counts overlaps for a batch of cells at a time,
    so the many pairs below the threshold never become rows.
    """
    knn_edges = lists.select(
        "unit",
        "cell_id",
        F.size("neighbors").alias("k"),
        F.explode("neighbors").alias("via"),
    )
    n_parts = F.ceil(F.count("*") / CHOOSERS_PER_ROW).alias("n_parts")
    hubs = Lookup(
        knn_edges.groupBy("unit", "via").agg(n_parts).filter(F.col("n_parts") > 1),
        ["unit", "via"],
    )
    salted = hubs.attach(knn_edges, "left").withColumn(
        "part", F.pmod(F.xxhash64("cell_id"), F.col("n_parts"))
    )
    reverse_lists = salted.groupBy("unit", "via", "k", "part").agg(
        F.sort_array(F.collect_list("cell_id")).alias("others")
    )

    candidates = reverse_lists.filter(F.col("part").isNull()).select(
        "*", F.posexplode("others").alias("at", "src")
    )
    candidates = candidates.select(
        "unit",
        "src",
        "k",
        F.slice("others", F.col("at") + 2, F.size("others")).alias("others"),
    )
    if not hubs.is_empty:
        replicated = hubs.attach(knn_edges).withColumn(
            "part", each_below(F.col("n_parts"))
        )
        hub_candidates = replicated.join(
            reverse_lists, ["unit", "via", "k", "part"]
        ).withColumnRenamed("cell_id", "src")
        candidates = candidates.unionByName(hub_candidates.select(*candidates.columns))

    candidates = candidates.repartition(task_count(lists.sparkSession), "unit", "src")
    candidates = candidates.groupBy("unit", "src", "k").agg(
        F.flatten(F.collect_list("others")).alias("others")
    )
    schema = "unit bigint, src bigint, dst bigint, shared int, weight double"
    return map_batches(
        candidates, partial(_count_overlaps, min_weight=min_weight), schema
    )


def _count_overlaps(cells: pa.RecordBatch, min_weight: float) -> KernelOutput:
    """Yield Jaccard-weighted edges. ``others`` lists a cell once for each neighbour it shares with ``src``."""
    unit, src, k = (cells[name].to_numpy() for name in ("unit", "src", "k"))
    others = cells["others"].flatten().dictionary_encode()
    row_indices = np.repeat(
        np.arange(len(src)), cells["others"].value_lengths().to_numpy()
    )
    pair_keys, shared = np.unique(
        row_indices << 32 | others.indices.to_numpy(), return_counts=True
    )
    rows = pair_keys >> 32
    dst = others.dictionary.to_numpy()[pair_keys & 0xFFFFFFFF]
    weight = shared / (2 * k[rows] - shared)
    mask = (weight >= min_weight) & (src[rows] < dst)
    rows = rows[mask]
    yield {
        "unit": unit[rows],
        "src": src[rows],
        "dst": dst[mask],
        "shared": shared[mask],
        "weight": weight[mask],
    }


def build_snn_graph(lists: DataFrame) -> DataFrame:
    """Return all `shared_neighbor_edges` for the output of `build_neighbor_lists`.

    Large groups of duplicate cells are collapsed as in `build_collapsed_snn_graph`, so their overlaps are counted
    only once. Their pairs are expanded last, each once and without a shuffle.
    """
    collapsed, shards = _collapse_duplicates(lists)
    if shards is None:
        return shared_neighbor_edges(collapsed)
    edges = shared_neighbor_edges(collapsed.filter("vertex = cell_id"))
    self_loops = shards.table.selectExpr(
        "unit", "vertex", "vertex", "k - 1", "(k - 1) / (k + 1)"
    ).toDF(*edges.columns)
    return _expand_to_cell_edges(
        materialize(edges.union(self_loops)), collapsed
    ).select(*edges.columns)


def build_collapsed_snn_graph(lists: DataFrame) -> CellGraph:
    """Build and materialize the SNN graph used for clustering from the output of `build_neighbor_lists`.

    Among identical points, all but the first k have the same neighbours apart from themselves and appear in no other
    neighbour list. To avoid a clique of quadratic size, they are collapsed into at most `DUPLICATE_SHARDS` vertices
    with summed edge weights, which preserves the modularity of every partition of the vertices.
    """
    collapsed, shards = _collapse_duplicates(lists)
    if shards is None:
        return CellGraph(
            collapsed.drop("neighbors"),
            materialize(shared_neighbor_edges(collapsed).drop("shared")),
        )

    n_copies, k = F.col("copies"), F.col("k")
    edges = shared_neighbor_edges(
        collapsed.filter(F.col("vertex") == F.col("cell_id"))
    ).drop("shared")
    for endpoint in ("src", "dst"):
        sizes = Lookup(
            shards.table.select("unit", F.col("vertex").alias(endpoint), n_copies),
            ["unit", endpoint],
        )
        weight = F.col("weight") * F.coalesce(n_copies, F.lit(1))
        edges = sizes.attach(edges, "left").withColumn("weight", weight).drop("copies")
    loop_weight = n_copies / 2 * (n_copies - 1) * (k - 1) / (k + 1)
    self_loops = shards.table.select("unit", "vertex", "vertex", loop_weight).toDF(
        "unit", "src", "dst", "weight"
    )
    return CellGraph(
        collapsed.drop("neighbors"), materialize(edges.unionByName(self_loops))
    )


def _collapse_duplicates(lists: DataFrame) -> tuple[DataFrame, Lookup | None]:
    """Return the materialized lists with each cell's ``vertex``, and any collapsed vertices' ``copies`` and ``k``."""
    lists = materialize(lists)
    columns = ("unit", "cell_id", "neighbors", "vertex")
    sharded = _assign_duplicate_shards(lists)
    if sharded is None:
        return lists.withColumn("vertex", F.col("cell_id")).select(*columns), None
    shard_key = ["unit", "copy_of", "shard"]
    shards = sharded.dropna(subset=["shard"]).groupBy(
        *shard_key, F.size("neighbors").alias("k")
    )
    shards = Lookup(
        shards.agg(F.min("cell_id").alias("vertex"), F.count("*").alias("copies")),
        shard_key,
    )
    collapsed = shards.attach(sharded, "left").withColumn(
        "vertex", F.coalesce("vertex", "cell_id")
    )
    return materialize(collapsed.select(*columns)), shards


def _expand_to_cell_edges(edges: DataFrame, vertex_of: DataFrame) -> DataFrame:
    """Expand each edge into the ``n_pairs`` cell pairs it represents, distributing the work across all tasks."""
    sizes = vertex_of.groupBy("unit", "vertex").count().filter("count > 1")
    collapsed = Lookup(sizes, ["unit", "vertex"]).attach(vertex_of)
    n_tasks = task_count(edges.sparkSession)
    pairs = edges.withColumn("is_loop", F.col("src") == F.col("dst"))
    for endpoint in ("src", "dst"):
        cells = collapsed.selectExpr(
            "unit", f"vertex AS {endpoint}", "cell_id", f"count AS n_{endpoint}"
        )
        pairs = attach(
            pairs.repartition(n_tasks, "unit", "src", "dst"),
            cells,
            ["unit", endpoint],
            "left",
        )
        pairs = (
            pairs.withColumn(endpoint, F.coalesce("cell_id", endpoint))
            .fillna(1, f"n_{endpoint}")
            .drop("cell_id")
        )
    endpoints = {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    n_pairs = F.expr("n_src * if(is_loop, (n_dst - 1) / 2, n_dst)")
    return pairs.filter("NOT is_loop OR src < dst").withColumns(
        endpoints | {"n_pairs": n_pairs}
    )


def _assign_duplicate_shards(lists: DataFrame) -> DataFrame | None:
    """Assign a group (``copy_of``) and ``shard`` to excess duplicates in large groups, or return None if none exist."""
    is_excess_duplicate = (F.array_max("distances") == 0) & (
        F.array_max("neighbors") == F.col("cell_id")
    )
    flagged = lists.withColumn(
        "copy_of", F.when(is_excess_duplicate, F.get("neighbors", 1))
    )
    groups = flagged.dropna(subset=["copy_of"]).groupBy("unit", "copy_of")
    groups = groups.agg(
        F.min("cell_id").alias("kth_copy"), F.count("*").alias("n_late")
    )
    large_groups = Lookup(
        groups.filter(F.col("n_late") > DUPLICATE_SHARDS), ["unit", "copy_of"]
    )
    if large_groups.is_empty:
        return None
    shard_hash = F.xxhash64(F.try_subtract("cell_id", "kth_copy"))
    shard = F.when(
        F.col("cell_id") > F.col("kth_copy"),
        F.pmod(shard_hash, F.lit(DUPLICATE_SHARDS)),
    )
    return large_groups.attach(flagged, "left").withColumn("shard", shard)


def build_fuzzy_edges(lists: DataFrame, k: int) -> DataFrame:
    """Build a symmetric, locally scaled cosine-distance graph from `build_neighbor_lists` over unit vectors.

    A cell's `k` - 1 neighbours get membership strengths that decay beyond its nearest distinct neighbour and sum to
    log2(k). An edge's ``weight`` is the fuzzy union of both directions, and ``choosers`` lists the endpoints that
    have the other as a neighbour.
    """

    @F.arrow_udf("array<double>")
    def strengths_udf(chord_distances: pa.Array) -> pa.Array:
        lengths = chord_distances.value_lengths().to_numpy()
        cosine_distances = chord_distances.flatten().to_numpy() ** 2 / 2
        return to_list_array(
            _compute_membership_strengths(cosine_distances, lengths, math.log2(k)),
            lengths,
        )

    neighbors = F.slice("neighbors", 2, k - 1).alias("other")
    scaled = lists.select(
        "unit",
        "cell_id",
        neighbors,
        strengths_udf(F.slice("distances", 2, k - 1)).alias("strength"),
    )
    knn_edges = scaled.select(
        "unit", "cell_id", F.inline(F.arrays_zip("other", "strength"))
    )
    endpoints = F.least("cell_id", "other").alias("src"), F.greatest(
        "cell_id", "other"
    ).alias("dst")
    # A pair has at most two rows, so shuffle before aggregating: partial aggregates would be several times wider.
    pairs = knn_edges.select(
        "unit",
        *endpoints,
        (F.col("cell_id") < F.col("other")).alias("from_src"),
        "strength",
    )
    pairs = pairs.repartition("unit", "src").withColumn(
        "cell_id", F.expr("if(from_src, src, dst)")
    )
    intersection = F.when(
        F.count("*") == 2, F.min("strength") * F.max("strength")
    ).otherwise(0.0)
    source_cells = F.array_distinct(F.array(F.min("cell_id"), F.max("cell_id")))
    weight = (F.sum("strength") - intersection).alias("weight")
    return pairs.groupBy("unit", "src", "dst").agg(
        weight, source_cells.alias("choosers")
    )


def _compute_membership_strengths(
    distances: np.ndarray, lengths: np.ndarray, target: float
) -> np.ndarray:
    """Compute membership strengths, finding every cell's bandwidth by vectorized bisection.

    The search bounds are wide enough that an unreachable `target` yields the limiting strengths.
    """
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    nearest = np.full(len(lengths), np.inf)
    np.minimum.at(
        nearest,
        row_indices,
        np.where(distances > ZERO_DISTANCE_TOLERANCE, distances, np.inf),
    )
    shifted_distances = np.maximum(
        distances - np.where(np.isfinite(nearest), nearest, 0.0)[row_indices], 0.0
    )
    low = np.full(len(lengths), -40.0)
    high = np.full(len(lengths), 40.0)
    strengths = shifted_distances
    for _ in range(BISECTION_STEPS):
        log_bandwidth = (low + high) / 2
        strengths = np.exp(-shifted_distances * np.exp(-log_bandwidth)[row_indices])
        exceeds_target = np.bincount(row_indices, strengths, len(lengths)) > target
        low = np.where(exceeds_target, low, log_bandwidth)
        high = np.where(exceeds_target, log_bandwidth, high)
    return strengths
