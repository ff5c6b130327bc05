"""Balanced kd-trees, stored as arrays for vectorized traversal of many points at once."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A kd-tree in heap layout: node n (1-based) has children 2n and 2n + 1. Points above ``cuts[n]`` go to 2n + 1.

    ``lows`` and ``highs`` are the bounds of each node's region. The regions at each level cover the whole space, so a
    tree fitted on a sample also works for points outside the sample.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_leaves: float) -> KdTree:
        """Split the points at the median of their widest axis until there are at least `n_leaves` leaves."""
        size = 1 << math.ceil(math.log2(max(n_leaves, 1)))
        axes = np.zeros(size, int)
        thresholds = np.full(size, np.inf)
        highs = np.full((2 * size, points.shape[1]), np.inf)
        lows, points_by_node = -highs, {1: points}
        for node in range(1, size):
            node_points = points_by_node.pop(node)
            children = slice(2 * node, 2 * node + 2)
            if len(node_points):
                axes[node] = np.ptp(node_points, axis=0).argmax()
                thresholds[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axes[node]] = lows[2 * node + 1, axes[node]] = thresholds[
                node
            ]
        return cls(axes, thresholds, lows, highs)

    @property
    def depth(self) -> int:
        return len(self.axes).bit_length() - 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the leaves within each point's radius. Return parallel arrays of ascending point indices and leaves."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_range = (
                squared_box_distances(points[rows], self.lows[nodes], self.highs[nodes])
                <= squared_radii[rows]
            )
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes


def squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distances from points to bounding boxes, or 0 for a point inside its box."""
    return np.square(np.maximum(np.maximum(lows - points, points - highs), 0)).sum(
        axis=-1
    )
