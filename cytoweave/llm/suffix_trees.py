"""Executor-side helpers for substring deduplication: anchors, suffix paths and suffix subtrees.

The suffix tree is truncated at the depth of one window, since only nodes at that depth matter. A suffix is represented
by its *path*: fast 64-bit fingerprints of its first 1, 3, 9, ... words, used only for partitioning, followed by 128 bits
of the SHA-256 of its full window, which determine equality. Each suffix is thus a few integers, not a copy of its words.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np

from cytoweave.llm.words import Words, gram_hashes, mix64, sliding_reduce

DEPTH_GROWTH = 3


def path_depths(window: int) -> list[int]:
    """Return the prefix lengths, in words, at which suffixes are compared. The digest's second half adds one level."""
    depths = [1]
    while depths[-1] < window:
        depths.append(min(depths[-1] * DEPTH_GROWTH, window))
    return [*depths, window + 1]


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor (minimizer), the minimum hash of its half-window n-grams. Equal windows share it."""
    ngram_size = (window + 1) // 2
    return mix64(
        sliding_reduce(
            gram_hashes(word_hashes, ngram_size), window - ngram_size + 1, np.minimum
        )
    ).view(np.int64)


def suffix_paths(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the path of the suffix at each word index in `starts`, one row per suffix."""
    hashes = words.hashes()
    keep_mask = words.data != ord(" ")
    keep_mask[words.ends] = True
    normalised = words.data[keep_mask].tobytes()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    spans = zip(offsets[starts].tolist(), offsets[starts + window].tolist())
    digests = np.frombuffer(
        b"".join(
            [hashlib.sha256(normalised[start:end]).digest() for start, end in spans]
        ),
        np.uint64,
    )
    prefixes = (
        gram_hashes(hashes, depth)[starts] for depth in path_depths(window)[:-2]
    )
    return np.column_stack([*prefixes, digests.reshape(-1, 4)[:, :2]])


def split_levels(paths: np.ndarray, hot_prefixes: np.ndarray) -> np.ndarray:
    """Count each path's leading prefixes found in the sorted `hot_prefixes`. The next prefix identifies its subtree."""
    levels = np.zeros(len(paths), int)
    active = np.arange(len(paths) if len(hot_prefixes) else 0)
    for prefixes in paths.T:
        nearest = hot_prefixes.take(
            np.searchsorted(hot_prefixes, prefixes[active]), mode="clip"
        )
        active = active[nearest == prefixes[active]]
        levels[active] += 1
    return levels


class Subtrees(NamedTuple):
    """Suffix subtrees as arrays: `leaves` in depth-first order, and in `branches` the branching depth of each leaf.

    An internal node at depth d is a maximal run of leaves in which all but the first branch off at depth d or deeper.
    """

    leaves: np.ndarray
    branches: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray, depths: list[int]) -> Subtrees:
        """Build the trees level by level, sorting and splitting only the nodes that still hold multiple suffixes."""
        leaves = np.arange(len(paths))
        branches = np.zeros(len(paths), int)
        active, parent_depth = np.arange(len(paths)), 0
        for labels, depth in zip(paths.T, depths):
            nodes = np.cumsum(branches[active] < parent_depth)
            labels = labels[leaves[active]]
            order = np.argsort(labels)
            order = order[np.argsort(nodes[order], kind="stable")]
            leaves[active], labels = leaves[active[order]], labels[order]
            matches_prev = np.zeros(len(order) + 1, bool)
            matches_prev[1:-1] = (labels[1:] == labels[:-1]) & (nodes[1:] == nodes[:-1])
            branches[active[matches_prev[:-1]]] = depth
            active = active[matches_prev[:-1] | matches_prev[1:]]
            parent_depth = depth
        return cls(leaves, branches)

    def least_below(self, values: np.ndarray, depth: int) -> np.ndarray:
        """For each suffix, return the minimum of `values` over the leaves of its ancestor at `depth`."""
        node_starts = np.flatnonzero(self.branches < depth)
        minima = np.empty_like(values)
        node_minima = np.minimum.reduceat(values[self.leaves], node_starts)
        minima[self.leaves] = np.repeat(
            node_minima, np.diff(node_starts, append=len(values))
        )
        return minima
