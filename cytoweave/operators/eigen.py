"""Compute the leading eigenpairs of a symmetric matrix whose size scales with the number of features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_DIRECT_SOLVE_SIZE = 1000
LANCZOS_BLOCK_SIZE = 4
DIRECTIONS_PER_PAIR = 4
MAX_SUBSPACE_BLOCKS = 4
MAX_MATRIX_PRODUCTS = 500


def leading_eigenpairs(
    matrix: np.ndarray, count: int, tolerance: float = 1e-12
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their unit eigenvectors as columns."""
    if (
        len(matrix) > MAX_DIRECT_SOLVE_SIZE
        and (eigenpairs := _block_lanczos(matrix, count, tolerance)) is not None
    ):
        return eigenpairs
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1][:count], vectors[:, ::-1][:, :count]


def solve_eigenpairs_iteratively(
    matmul: Callable[[np.ndarray], np.ndarray],
    size: int,
    count: int,
    tolerance: float = 1e-12,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `leading_eigenpairs` matrix-free, using a small number of `matmul` products with blocks of columns.

    Each iteration expands the subspace with the residuals of the leading Ritz vectors, then truncates it to the best
    `MAX_SUBSPACE_BLOCKS` blocks.
    """
    block_size = min(size, max(DIRECTIONS_PER_PAIR * count, 64))
    basis, products = np.zeros((2, size, 0))
    block = np.random.default_rng(0).normal(size=(size, block_size))
    for _ in range(MAX_MATRIX_PRODUCTS):
        block = block[:, : size - basis.shape[1]]
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        basis = np.hstack([basis, block])
        products = np.hstack([products, matmul(block)])
        values, coeffs = np.linalg.eigh(basis.T @ products)
        values, coeffs, is_full_basis = (
            values[::-1],
            coeffs[:, ::-1][:, : MAX_SUBSPACE_BLOCKS * block_size].copy(),
            len(values) == size,
        )
        basis = basis @ coeffs
        products = products @ coeffs
        block = products[:, :block_size] - basis[:, :block_size] * values[:block_size]
        if (
            is_full_basis
            or np.linalg.norm(block[:, :count], axis=0).max() <= tolerance * values[0]
        ):
            return values[:count], basis[:, :count]
    raise ArithmeticError(
        f"The components did not converge within {MAX_MATRIX_PRODUCTS} passes."
    )


def _block_lanczos(
    matrix: np.ndarray, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Compute the leading eigenpairs with block Lanczos, which is several times faster than a full decomposition.

    Return None if the iteration does not converge or the result may be incomplete.
    """
    max_dim = len(matrix) * 2 // 3
    basis = np.empty((max_dim, len(matrix)))
    products = np.empty((max_dim, len(matrix)))
    block = np.random.default_rng(0).normal(size=(LANCZOS_BLOCK_SIZE, len(matrix)))
    next_check = 6 * count + 100
    for dim in range(LANCZOS_BLOCK_SIZE, max_dim + 1, LANCZOS_BLOCK_SIZE):
        prev_basis = basis[: dim - LANCZOS_BLOCK_SIZE]
        new_rows = slice(dim - LANCZOS_BLOCK_SIZE, dim)
        for _ in range(2):
            block = np.linalg.qr((block - (block @ prev_basis.T) @ prev_basis).T)[0].T
        basis[new_rows] = block
        block = products[new_rows] = block @ matrix
        if dim < next_check:
            continue
        next_check = dim + dim // 6
        values, coeffs = np.linalg.eigh(basis[:dim] @ products[:dim].T)
        values = values[::-1][:count]
        coeffs = np.ascontiguousarray(coeffs[:, ::-1][:, :count].T)
        vectors = coeffs @ basis[:dim]
        if (
            np.linalg.norm(
                coeffs @ products[:dim] - values[:, None] * vectors, axis=1
            ).max()
            <= tolerance * values[0]
        ):
            # If an eigenvalue's observed multiplicity reaches the block size, its true multiplicity may be higher.
            gaps = values[: 1 - LANCZOS_BLOCK_SIZE] - values[LANCZOS_BLOCK_SIZE - 1 :]
            return (
                (values, vectors.T)
                if np.all(gaps > 1e-10 * values[0]) and values[0] > 0
                else None
            )
    return None
