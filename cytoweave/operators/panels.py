"""Exact search for large units, as a block nested loop join that shuffles every query and every point once.

In thirty dimensions a query can prune few buckets of its own cell type, so routing it to all the remaining ones would
shuffle a number of rows quadratic in the number of points. Instead, a task holds one *panel* (a block of queries) in
memory and streams the stored *slabs* (blocks of points) one at a time. The first slab is sampled from the whole unit,
giving each query an early bound on the distance to its own cell type. Only unpruned comparisons remain quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.arrow import (
    ARRAYS,
    Columns,
    KernelOutput,
    TaskPlacement,
    map_groups,
    map_rows,
    packed,
    to_list_array,
)
from cytoweave.operators.leaves import squared_distances
from cytoweave.runtime import Lookup, checkpoint, task_count

QUERIES_PER_PANEL = 16_384
MIN_PANEL_QUERIES = 1024
SLAB_POINTS = 16_384
LANE_SLABS = 64
OPENING_POINTS = 2000
N_PIVOTS = 64
BOUNDED_BUCKETS = 32
# A matrix product over this many points and pairs fits in the CPU cache.
PRODUCT_POINTS, PRODUCT_PAIRS = 2048, 1 << 18
DISTANCE_BATCH_SIZE = 2048
# Well above the rounding error of a distance bound when coordinates are scaled to at most 1.
MARGIN = 1e-6


def search_in_panels(
    queries: DataFrame,
    n_queries: int,
    points: DataFrame,
    sizes: DataFrame,
    k: int,
    query_counts: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return each query's `k` nearest points within its ``radius`` per *lane*, and the number of lanes.

    A lane is the partition of slabs that one task reads. `sizes` has ``n_points`` for each ``unit`` and ``bucket`` of
    `points`. Queries with a ``visits`` map probe only the buckets in its keys. If `query_counts` gives the number of
    queries ``n_asking`` per ``unit``, a unit's queries fill as few panels as possible, and only those read its slabs.
    """
    slabs = _build_slabs(points, sizes, with_opening="visits" not in queries.columns)
    n_points = sizes.agg(F.sum("n_points")).first()[0] or 0

    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_panels = n_cores * math.ceil(n_queries / QUERIES_PER_PANEL / n_cores)
    n_panels = max(1, min(n_panels, n_queries // MIN_PANEL_QUERIES))
    # Each lane adds a partial list per query to merge, so use only enough lanes to keep the cores busy.
    n_lanes = (
        math.ceil(min(n_points / (LANE_SLABS * SLAB_POINTS), n_cores / n_panels)) or 1
    )
    panel = F.pmod(F.xxhash64("cell_id"), F.lit(n_panels)).alias("panel")
    if query_counts is not None:
        unit_offset = F.sum("n_asking").over(Window.orderBy("unit")) - F.col("n_asking")
        queries = Lookup(
            query_counts.withColumn("n_before", unit_offset), ["unit"]
        ).attach(queries)
        position = F.col("n_before") + F.pmod(F.xxhash64("cell_id"), "n_asking")
        panel = F.floor(position * n_panels / max(n_queries, 1)).alias("panel")
    columns = ["unit", panel, "cell_id", "vec", "radius"]
    placement = TaskPlacement(n_panels, F.col("panel"))
    schema = "cell_ids array<bigint>, radii binary, queries binary, pivots binary, pivot_no array<int>"
    if "visits" in queries.columns:
        columns = [*columns, "visits"]
        schema = f"{schema}, {ARRAYS} binary"
    panels = checkpoint(
        map_groups(
            queries.select(*columns), ["unit", "panel"], _pack_panel, schema, placement
        )
    )

    # Spark pairs the checkpointed partitions without a shuffle, streaming the left side and buffering the right.
    pairs = (
        checkpoint(slabs)
        .coalesce(n_lanes)
        .join(panels.hint("shuffle_replicate_nl"), "unit")
    )
    output_schema = (
        "unit bigint, cell_id bigint, neighbors array<bigint>, distances array<double>"
    )
    return map_rows(pairs, partial(_search_lane, k=k), output_schema), n_lanes


def compute_pair_distances(
    queries: np.ndarray, points: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the given pairs' distances, summing one coordinate at a time so that results are exactly reproducible."""
    squared = np.zeros(len(rows))
    for start in range(0, len(rows), DISTANCE_BATCH_SIZE):
        batch = slice(start, start + DISTANCE_BATCH_SIZE)
        total = squared[batch]
        for squares in (
            (queries.take(rows[batch], axis=0) - points.take(columns[batch], axis=0))
            ** 2
        ).T:
            total += squares
    return np.sqrt(squared)


def top_k_per_row(
    rows: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's first `k` pairs, sorted by distance and then id."""
    order = np.lexsort((ids, distances, rows))
    return order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]


def _build_slabs(points: DataFrame, sizes: DataFrame, with_opening: bool) -> DataFrame:
    """Pack consecutive buckets into slabs, optionally moving a sample of a large unit into an *opening* slab.

    The opening slab is read first. Every point is in exactly one slab. Slab order affects how much a search can prune,
    never its result.
    """
    size = F.col("n_points")
    unit_window = Window.partitionBy("unit")
    extents = {
        "start": F.sum(size).over(unit_window.orderBy("bucket")) - size,
        "total": F.sum(size).over(unit_window),
    }
    members = Lookup(sizes.withColumns(extents), ["unit", "bucket"]).attach(points)
    position = F.col("start") + F.when(
        size > SLAB_POINTS, F.pmod(F.xxhash64("cell_id"), size)
    ).otherwise(0)
    is_sampled = F.pmod(F.xxhash64("cell_id", "total"), "total") < OPENING_POINTS
    opening = F.when(
        F.lit(with_opening) & (F.col("total") > 2 * SLAB_POINTS) & is_sampled, -1
    )
    slab = opening.otherwise(F.floor(position / SLAB_POINTS))
    bucket = opening.otherwise(F.col("bucket"))
    members = members.select(
        "unit", slab.alias("slab"), bucket.alias("bucket"), "cell_id", "vec"
    )

    n_tasks = task_count(points.sparkSession)
    task_key = F.hash("unit") + F.col("slab")
    n_opening_tasks = math.ceil(n_tasks / 16)
    task = F.when(
        F.col("slab") < 0, F.pmod(task_key, F.lit(n_opening_tasks))
    ).otherwise(n_opening_tasks + F.pmod(task_key, F.lit(n_tasks)))
    schema = (
        "ids array<bigint>, starts array<int>, buckets array<bigint>, points binary"
    )
    return map_groups(
        members,
        ["unit", "slab"],
        _pack_slab,
        schema,
        TaskPlacement(n_opening_tasks + n_tasks, task),
    )


def _pack_slab(members: Columns) -> KernelOutput:
    order = np.argsort(members.bucket, kind="stable")
    bucket_positions = np.arange(len(order)) - np.searchsorted(
        members.bucket[order], members.bucket[order]
    )
    starts = np.flatnonzero(bucket_positions % PRODUCT_POINTS == 0).astype(np.int32)
    buckets = members.bucket[order[starts]]
    yield {
        "ids": [members.cell_id[order]],
        "starts": [starts],
        "buckets": [buckets],
        "points": [members.vec[order]],
    }


def _pack_panel(probes: Columns) -> KernelOutput:
    """Pack a panel's queries into one row, along with a few *pivots*: the centroids of groups of nearby queries."""
    sample = probes.vec[:: math.ceil(len(probes.vec) / N_PIVOTS)]
    nearest = squared_distances(probes.vec, sample)[0].argmin(axis=1)
    _, pivot_no, counts = np.unique(nearest, return_inverse=True, return_counts=True)
    yield {
        "cell_ids": [probes.cell_id],
        "radii": [probes.radius],
        "queries": [probes.vec],
        "pivots": [
            np.column_stack(
                [np.bincount(pivot_no, axis) / counts for axis in probes.vec.T]
            )
        ],
        "pivot_no": [pivot_no.astype(np.int32)],
        **(_group_probes_by_bucket(probes.visits) if hasattr(probes, "visits") else {}),
    }


def _group_probes_by_bucket(visits: Columns) -> dict:
    """Build a CSR-style index from the sorted ``visited`` buckets to the panel rows (``visitors``) that probe them."""
    buckets = visits.keys[visits.key_no]
    probed_buckets, counts = np.unique(buckets, return_counts=True)
    query_rows = visits.row[np.argsort(buckets, kind="stable")].astype(
        np.min_scalar_type(visits.row[-1])
    )
    return {
        ARRAYS: packed(
            visited=probed_buckets,
            first_visitors=np.append(0, np.cumsum(counts)),
            visitors=query_rows,
        )
    }


def _get_bucket_queries(pair: Columns, bucket: int) -> np.ndarray:
    start, end = pair.first_visitors[
        np.searchsorted(pair.visited, [bucket, bucket + 1])
    ]
    return pair.visitors[start:end].astype(int)


def _search_lane(pairs: Iterator[Columns], k: int) -> KernelOutput:
    candidates_by_panel = {}
    for pair in pairs:
        if (pair.unit, pair.panel) not in candidates_by_panel:
            candidates_by_panel[pair.unit, pair.panel] = _NeighborCandidates(
                pair.cell_ids, pair.radii, k
            )
        _compare(pair, candidates_by_panel[pair.unit, pair.panel])
    for (unit, _), candidates in candidates_by_panel.items():
        yield {"unit": unit, **candidates.lists()}


class _NeighborCandidates:
    """A panel's candidate pairs with exact distances, and ``reach``, an upper bound on each query's search radius."""

    def __init__(self, cell_ids: np.ndarray, radii: np.ndarray, k: int) -> None:
        self.cell_ids = cell_ids.copy()
        self.reach = radii.copy()
        self.k = k
        self.room = len(cell_ids) * k
        self._pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._n_fresh = 0

    def add(self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> None:
        self._pairs.append((rows, ids, distances))
        self._n_fresh += len(rows)
        if self._n_fresh >= self.room / 4:
            self._tighten()

    def lists(self) -> dict:
        self._tighten()
        rows, ids, distances = self._cut()
        matched_rows, lengths = np.unique(rows, return_counts=True)
        neighbors = to_list_array(ids, lengths)
        distances = to_list_array(distances, lengths)
        return {
            "cell_id": self.cell_ids[matched_rows],
            "neighbors": neighbors,
            "distances": distances,
        }

    def _tighten(self) -> None:
        """Tighten each query's distance bound and prune the candidates beyond it.

        The high bits of a distance preserve its sort order, so one integer sort bounds every k-th distance.
        """
        rows, ids, distances = map(np.concatenate, zip(*self._pairs))
        keys = np.sort(rows << 32 | (np.abs(distances).view(np.int64) >> 32) + 1)
        counts = np.bincount(rows)
        full_rows = np.flatnonzero(counts >= self.k)
        kth_keys = keys[(np.cumsum(counts) - counts)[full_rows] + self.k - 1]
        self.reach[full_rows] = np.fmin(
            self.reach[full_rows], (kth_keys << 32).view(np.float64)
        )
        in_range = distances <= self.reach[rows]
        self._pairs, self._n_fresh = [
            (rows[in_range], ids[in_range], distances[in_range])
        ], 0
        if in_range.sum() > 2 * self.room:
            self._pairs = [self._cut()]

    def _cut(self) -> tuple[np.ndarray, ...]:
        top_k = top_k_per_row(*self._pairs[0], self.k)
        return tuple(column[top_k] for column in self._pairs[0])


def _compare(pair: Columns, candidates: _NeighborCandidates) -> None:
    """Prefilter a slab in float32, allowing for all rounding error, and add the remaining pairs at exact distances."""
    queries = pair.queries.reshape(len(pair.cell_ids), -1)
    n_dims, k = queries.shape[1], candidates.k
    points = pair.points.reshape(-1, n_dims)
    origin = np.median(points[:: math.ceil(len(points) / N_PIVOTS)], axis=0)
    query_vecs, point_vecs = queries - origin, points - origin
    scale = (
        max(query_vecs.max(), -query_vecs.min(), point_vecs.max(), -point_vecs.min())
        or 1.0
    )
    query_vecs /= scale
    point_vecs /= scale
    pivots = (pair.pivots.reshape(-1, n_dims) - origin) / scale
    query_sq_norms = np.einsum("ij,ij->i", query_vecs, query_vecs)
    point_sq_norms = np.einsum("ij,ij->i", point_vecs, point_vecs)

    rel_error = 4 * (n_dims + 4) * float(np.finfo(np.float32).eps)
    left, right = (
        np.ones((len(vecs), n_dims + 2), np.float32)
        for vecs in (query_vecs, point_vecs)
    )
    np.multiply(query_vecs, -2, out=left[:, :-2])
    left[:, -2], right[:, :-2], right[:, -1] = (
        (1 - rel_error) * query_sq_norms,
        point_vecs,
        (1 - rel_error) * point_sq_norms,
    )
    bucket_bounds = _gaps(
        query_vecs,
        query_sq_norms,
        pivots,
        pair.pivot_no,
        np.split(point_vecs, pair.starts[1:]),
    )
    pending, n_pending = [], 0

    def flush_pending() -> None:
        rows, columns = map(np.concatenate, zip(*pending))
        candidates.add(
            rows,
            pair.ids[columns],
            compute_pair_distances(queries, points, rows, columns),
        )

    for bucket, start, end in zip(
        pair.buckets, pair.starts.tolist(), [*pair.starts[1:].tolist(), len(points)]
    ):
        if hasattr(pair, "visitors"):
            query_rows = _get_bucket_queries(pair, bucket)
        else:
            query_rows = np.flatnonzero(next(bucket_bounds) <= candidates.reach / scale)
        bucket_matrix = np.ascontiguousarray(right[start:end].T)
        batch_size = PRODUCT_PAIRS // (end - start)
        for batch_start in range(0, len(query_rows), batch_size):
            rows = query_rows[batch_start : batch_start + batch_size]
            lower_bounds = left[rows] @ bucket_matrix
            limits = np.minimum(candidates.reach[rows] / scale, 2 * n_dims) ** 2
            in_range = _within_limits(lower_bounds, limits, rel_error)
            if np.count_nonzero(in_range) > 2 * k * len(rows):
                tolerance = (
                    2
                    * rel_error
                    * (query_sq_norms[rows] + point_sq_norms[start:end].max())
                )
                limits = np.minimum(
                    limits,
                    np.partition(lower_bounds, k - 1, axis=1)[:, k - 1] + tolerance,
                )
                in_range = _within_limits(lower_bounds, limits, rel_error)
            batch_rows, columns = np.divmod(_sparse_flatnonzero(in_range), end - start)
            pending.append((rows[batch_rows], start + columns))
            n_pending += len(batch_rows)
            if n_pending >= candidates.room / 4:
                flush_pending()
                pending, n_pending = [], 0
    if pending:
        flush_pending()


def _within_limits(
    squared: np.ndarray, limits: np.ndarray, rel_error: float
) -> np.ndarray:
    """Flag squared distances within their row's limit. The constant covers products that underflow in float32."""
    return squared <= (limits * (1 + rel_error) + 1e-30).astype(np.float32)[:, None]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse mask, packing it into bytes to skip unset entries eight at a time."""
    packed_mask = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed_mask != 0)
    set_bits = np.flatnonzero(np.unpackbits(packed_mask[nonzero_bytes]).view(bool))
    return nonzero_bytes[set_bits >> 3] * 8 + (set_bits & 7)


def _gaps(
    queries: np.ndarray,
    squares: np.ndarray,
    pivots: np.ndarray,
    pivot_no: np.ndarray,
    buckets: list[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield, per bucket, a lower bound on each query's distance to its points.

    The bound is the larger of the distances to the bucket's bounding ball and to its supporting hyperplane facing the
    query's pivot.
    """
    pivot_no = pivot_no.astype(int)
    pivot_dots = np.einsum("ij,ij->i", queries, pivots.take(pivot_no, axis=0))
    for start in range(0, len(buckets), BOUNDED_BUCKETS):
        batch = buckets[start : start + BOUNDED_BUCKETS]
        centres = np.array([points.mean(axis=0) for points in batch])
        for points, centre, centre_dots in zip(batch, centres, centres @ queries.T):
            normals = centre - pivots
            offsets = points - centre
            centre_distances = np.sqrt(
                np.maximum(squares - 2 * centre_dots + centre @ centre, 0)
            )
            ball_distances = centre_distances - math.sqrt(
                np.einsum("ij,ij->i", offsets, offsets).max()
            )
            min_projections = (normals @ points.T).min(axis=1)
            norms = np.maximum(np.linalg.norm(normals, axis=1), MARGIN)
            yield np.maximum(
                ball_distances,
                (min_projections[pivot_no] - centre_dots + pivot_dots)
                / norms[pivot_no],
            ) - MARGIN
