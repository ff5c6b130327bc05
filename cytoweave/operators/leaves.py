"""Exact candidate pruning within one tile of a nearest-neighbour search.

Most of the variance within a cell type lies along a few directions, so each tile is recursively bisected along its
leading principal components into small *leaves*. A query is compared with a leaf only if both the leaf's bounding
sphere and its bounding box in those components are within the query's current k-th nearest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF_SIZE = 96
LEADING_COMPONENTS = 8
# Relative to the squared norms that a squared distance is computed from; well above its floating-point error.
ROUNDING_TOLERANCE = 1e-11


def find_candidate_pairs(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and point indices covering each query's `k` nearest neighbours within its radius, including ties.

    Each query scans the leaves from nearest to farthest, in passes of 1, 3, 12, ... leaves, so that all queries that
    reach a leaf in the same pass share one matrix multiplication.
    """
    mean = points.mean(axis=0)
    queries, points = queries - mean, points - mean
    components = np.linalg.eigh(points.T @ points)[1][:, -LEADING_COMPONENTS:]
    query_pcs = queries @ components
    point_pcs = points @ components
    leaves = list(_split_into_leaves(np.arange(len(points)), point_pcs))
    boxes = [
        (point_pcs[leaf].min(axis=0), point_pcs[leaf].max(axis=0)) for leaf in leaves
    ]

    left = _augment_left(queries)
    right = _augment_right(points)
    tolerance = ROUNDING_TOLERANCE * (left[:, -2] + right[:, -1].max())
    centres = np.array([points[leaf].mean(axis=0) for leaf in leaves])
    leaf_radii = [
        np.linalg.norm(points[leaf] - centre, axis=1).max()
        for leaf, centre in zip(leaves, centres)
    ]
    centre_dists = np.sqrt(np.maximum(_augment_right(centres) @ left.T - tolerance, 0))
    lower_bounds = np.maximum(centre_dists - np.array(leaf_radii)[:, None], 0) ** 2
    passes = np.empty(centre_dists.shape, np.int8)
    np.put_along_axis(
        passes,
        centre_dists.argsort(axis=0),
        np.ceil(np.log2(np.arange(len(leaves)) + 1) / 2)[:, None],
        0,
    )

    top_k = np.repeat(radii[:, None] ** 2, k, axis=1)
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    cutoff = top_k[:, -1] + tolerance
    for pass_idx in range(passes.max() + 1):
        for leaf, (low, high), lower_bound, leaf_pass in zip(
            leaves, boxes, lower_bounds, passes
        ):
            active = np.flatnonzero((leaf_pass == pass_idx) & (lower_bound <= cutoff))
            box_offsets = query_pcs[active] - query_pcs[active].clip(low, high)
            active = active[
                np.einsum("ij,ij->i", box_offsets, box_offsets) <= cutoff[active]
            ]
            if len(active):
                sq_dists = _compare(left[active], right[leaf])
                top_k[active] = np.partition(
                    np.hstack([top_k[active], sq_dists]), k - 1, axis=1
                )[:, :k]
                cutoff[active] = top_k[active, -1] + tolerance[active]
                rows, columns = np.divmod(
                    np.flatnonzero(sq_dists <= cutoff[active, None]), len(leaf)
                )
                candidates.append(
                    (active[rows], leaf[columns], sq_dists[rows, columns])
                )
    rows, columns, sq_dists = map(np.concatenate, zip(*candidates))
    return rows[sq_dists <= cutoff[rows]], columns[sq_dists <= cutoff[rows]]


def squared_distances(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances, computed with one matrix product, and a rounding error bound per row."""
    mean = columns.mean(axis=0)
    left = _augment_left(rows - mean)
    right = _augment_right(columns - mean)
    return left @ right.T, ROUNDING_TOLERANCE * (left[:, -2] + right[:, -1].max())


def _split_into_leaves(
    indices: np.ndarray, coordinates: np.ndarray
) -> Iterator[np.ndarray]:
    if len(indices) <= LEAF_SIZE:
        yield indices
        return
    node_coords = coordinates[indices]
    for half in np.array_split(
        indices[np.argsort(node_coords[:, node_coords.var(axis=0).argmax()])], 2
    ):
        yield from _split_into_leaves(half, coordinates)


def _augment_left(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [-2 * points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
    )


def _augment_right(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.ones(len(points)), np.einsum("ij,ij->i", points, points)]
    )


def _compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between points augmented by `_augment_left` and `_augment_right`."""
    return left @ right.T
