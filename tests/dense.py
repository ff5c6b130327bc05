"""Brute-force reference implementations on dense NumPy matrices, written independently of the library."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from cytoweave.queries.common_sql import (
    ATLAS_COUNTS,
    BEAD_COUNTS,
    LATENT_CELLS,
    SPOT_COUNTS,
)
from tests.compare import run_sql_to_pandas


def pivot_wide(long_df: pd.DataFrame, index, columns: str, values: str) -> pd.DataFrame:
    return (
        long_df.pivot(index=index, columns=columns, values=values)
        .fillna(0.0)
        .sort_index()
        .sort_index(axis=1)
    )


def load_slice_matrices(data_dir: str, kind: str) -> dict[int, pd.DataFrame]:
    """Load a barcode-by-feature count matrix for each ``spot`` or ``bead`` slice."""
    counts = run_sql_to_pandas(
        f"WITH {SPOT_COUNTS if kind == 'spot' else BEAD_COUNTS} FROM counts", data_dir
    )
    return {
        slice_id: pivot_wide(rows, "barcode", "feature", "umis")
        for slice_id, rows in counts.groupby("slice_id")
    }


def load_atlas_matrix(data_dir: str) -> pd.DataFrame:
    return pivot_wide(
        run_sql_to_pandas(f"WITH {ATLAS_COUNTS} FROM atlas", data_dir),
        "cell_id",
        "feature",
        "umis",
    )


def load_latent_vectors(
    data_dir: str, nonzero: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    cells = run_sql_to_pandas(
        f"WITH {LATENT_CELLS} SELECT cell_id, vec FROM latent_cells ORDER BY cell_id",
        data_dir,
    )
    vectors = np.vstack(cells["vec"])
    mask = vectors.any(axis=1) | (not nonzero)
    return cells["cell_id"].to_numpy()[mask], vectors[mask]


def centred_residuals(counts: pd.DataFrame) -> tuple[pd.DataFrame, pd.Index]:
    """Return clipped, centred Pearson residuals and the feature names sorted by descending residual variance.

    Only features detected in at least 5 cells are included.
    """
    depth, n = counts.sum(axis=1), len(counts)
    filtered = counts.loc[:, (counts > 0).sum() >= 5]
    mu = np.outer(depth, filtered.sum()) / depth.sum()
    residuals = (filtered - mu) / np.sqrt(mu + mu**2 / 100)
    variance = residuals.clip(-np.sqrt(n), np.sqrt(n)).var().round(9)
    clipped = residuals.clip(-np.sqrt(n / 30), np.sqrt(n / 30))
    return clipped - clipped.mean(), (-variance).sort_values(kind="stable").index


def corrected_counts(counts: pd.DataFrame) -> pd.DataFrame:
    """Return counts corrected to the median sequencing depth, for features detected in at least 5 cells."""
    depth = counts.sum(axis=1)
    filtered = counts.loc[:, (counts > 0).sum() >= 5]
    mu = np.outer(depth, filtered.sum()) / depth.sum()
    median_mu = depth.median() * filtered.sum() / depth.sum()
    corrected = median_mu + (filtered - mu) / np.sqrt(mu + mu**2 / 100) * np.sqrt(
        median_mu + median_mu**2 / 100
    )
    return np.floor(corrected + 0.5).clip(lower=0)


def rank_sum_p_values(group_a: pd.DataFrame, group_b: pd.DataFrame) -> pd.Series:
    """Return the two-sided Wilcoxon rank-sum p-value for each column.

    Uses the normal approximation with tie and continuity corrections.
    """
    ranks = pd.concat([group_a, group_b]).rank()
    deviation = (ranks[: len(group_a)].sum() - len(group_a) * ranks.mean()).abs()
    z = (deviation - 0.5).clip(lower=0) / np.sqrt(
        len(group_a) * len(group_b) / len(ranks) * ranks.var()
    )
    return (z.fillna(0.0) / np.sqrt(2)).map(math.erfc)


def pca_loadings(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sign-normalized leading eigenvectors of Z'Z and their eigenvalues."""
    values, vectors = np.linalg.eigh(matrix.T @ matrix)
    values = values[::-1][:count]
    vectors = vectors[:, ::-1][:, :count]
    vectors = vectors[:, values > 1e-9 * values[0]]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])])
    return vectors * signs, values[: vectors.shape[1]]


def distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((columns - row) ** 2).sum(axis=1)) for row in rows])


def nearest_neighbor_indices(points: np.ndarray, k: int) -> np.ndarray:
    distance_matrix = distances(points, points)
    np.fill_diagonal(distance_matrix, -1)
    return np.argsort(distance_matrix, axis=1, kind="stable")[:, 1 : k + 1]


def shared_neighbor_graph(points: np.ndarray, k: int = 20) -> np.ndarray:
    """Return the shared nearest neighbour (SNN) graph as a symmetric weight matrix."""
    adjacency = np.eye(len(points))
    np.put_along_axis(adjacency, nearest_neighbor_indices(points, k - 1), 1, axis=1)
    shared = adjacency @ adjacency.T
    weights = shared / (2 * min(k, len(points)) - shared)
    np.fill_diagonal(weights, 0)
    return np.where(weights >= 1 / 15, weights, 0)


def modularity(graph: np.ndarray, labels: np.ndarray, resolution: float) -> float:
    total = graph.sum()
    intra_weight = graph[labels[:, None] == labels].sum()
    return (
        intra_weight / total
        - resolution * (np.bincount(labels, graph.sum(axis=1)) ** 2).sum() / total**2
    )


def sequential_louvain(graph: np.ndarray, resolution: float) -> np.ndarray:
    """Run standard Louvain clustering: move vertices until convergence, contract the graph, and repeat."""
    degrees = graph.sum(axis=1)
    labels = list(range(len(graph)))
    totals = degrees.copy()
    moved = True
    edges = [
        [(dst, row[dst]) for dst in np.flatnonzero(row) if dst != src]
        for src, row in enumerate(graph)
    ]
    while moved:
        moved = False
        for vertex, current_label in enumerate(labels):
            label_weights = defaultdict(float, {current_label: 1e-12})
            for neighbor, weight in edges[vertex]:
                label_weights[labels[neighbor]] += weight
            totals[current_label] -= degrees[vertex]
            cost = resolution * degrees[vertex] / degrees.sum()
            labels[vertex] = max(
                label_weights,
                key=lambda label: label_weights[label] - cost * totals[label],
            )
            totals[labels[vertex]] += degrees[vertex]
            moved |= labels[vertex] != current_label
    communities, labels = np.unique(labels, return_inverse=True)
    if len(communities) == len(graph):
        return labels
    membership = np.eye(len(communities))[labels]
    return sequential_louvain(membership.T @ graph @ membership, resolution)[labels]


def trustworthiness(vectors: np.ndarray, embedding: np.ndarray, k: int = 15) -> float:
    """Score how well neighbours in the embedding match neighbours by cosine distance in the input; 1 is perfect."""
    n = len(vectors)
    order = nearest_neighbor_indices(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), n
    )
    ranks = np.zeros((n, n), int)
    np.put_along_axis(ranks, order, np.arange(1, n), axis=1)
    penalty = np.maximum(
        np.take_along_axis(ranks, nearest_neighbor_indices(embedding, k), axis=1) - k, 0
    ).sum()
    return 1 - 2 * penalty / (k * n * (2 * n - 3 * k - 1))


def spatial_weights(positions: np.ndarray) -> np.ndarray:
    squared = distances(positions, positions) ** 2
    weights = np.divide(1, squared, out=np.zeros_like(squared), where=squared > 0)
    return weights / weights.sum(axis=1, keepdims=True)


def morans_i(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
    centred = values - values.mean(axis=0)
    sum_sq = (centred**2).sum(axis=0)
    return (centred * (spatial_weights(positions) @ centred)).sum(axis=0) / np.where(
        sum_sq > 1e-20, sum_sq, np.nan
    )


def purity(cells: pd.DataFrame, cluster_col: str, label_col: str) -> float:
    """Return the fraction of labelled cells that have their cluster's most frequent label."""
    contingency = pd.crosstab(cells[cluster_col], cells[label_col])
    return contingency.max(axis=1).sum() / contingency.to_numpy().sum()


def neighbor_agreement(points: np.ndarray, labels: pd.Series) -> float:
    """Return the fraction of labelled cells whose nearest labelled neighbour has the same label."""
    known_labels = labels.dropna().to_numpy()
    return (
        known_labels
        == known_labels[
            nearest_neighbor_indices(points[labels.notna().to_numpy()], 1)[:, 0]
        ]
    ).mean()


def is_numbered_by_size(clusters: pd.Series) -> bool:
    sizes = np.bincount(clusters)
    return bool(sizes.all() and (np.diff(sizes) <= 0).all())
