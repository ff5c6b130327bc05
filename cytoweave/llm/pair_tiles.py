"""Count pairs of frequency-ranked ids by direct addressing.

The pair matrix is split into tiles. Frequent ids are close together, so a few tiles hold most occurrences; these are
counted in dense arrays, without hashing or sorting. The remaining sparse tiles are counted as sorted coordinate lists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ID_BITS = 31
SIDE_BITS = 8
CELL_BITS = 2 * SIDE_BITS
# At or above this threshold, a dense tile needs at most eight counters per occurrence.
DENSE_OCCURRENCES = (1 << CELL_BITS) // 8

_SIDE = (1 << SIDE_BITS) - 1
_CELL = (1 << CELL_BITS) - 1
_TILE_BITS = ID_BITS - SIDE_BITS


def encode_pair_addresses(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids below 2 ** `ID_BITS` into an int64: the tile, then `CELL_BITS` bits for the cell in it."""
    left = left.astype(np.int64)
    right = right.astype(np.int64)
    tile = (left >> SIDE_BITS) << _TILE_BITS | right >> SIDE_BITS
    return tile << CELL_BITS | (left & _SIDE) << SIDE_BITS | right & _SIDE


def decode_pair_address(address: Column) -> list[Column]:
    """Unpack an address from `encode_pair_addresses` into its ``left`` and ``right`` id columns."""

    def extract_bits(offset: int, width: int) -> Column:
        return F.shiftright(address, offset) % (1 << width)

    left = F.shiftleft(
        extract_bits(CELL_BITS + _TILE_BITS, _TILE_BITS), SIDE_BITS
    ) + extract_bits(SIDE_BITS, SIDE_BITS)
    right = F.shiftleft(extract_bits(CELL_BITS, _TILE_BITS), SIDE_BITS) + extract_bits(
        0, SIDE_BITS
    )
    return [left.alias("left"), right.alias("right")]


def count_pairs(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses and their counts."""
    tile_idx, tiles = pd.factorize(addresses >> CELL_BITS)
    is_dense = np.bincount(tile_idx) >= DENSE_OCCURRENCES
    in_dense = is_dense[tile_idx]
    dense_idx = np.cumsum(is_dense) - 1

    counters = np.bincount(
        dense_idx[tile_idx[in_dense]] << CELL_BITS | addresses[in_dense] & _CELL
    )
    nonzero = np.flatnonzero(counters)
    dense = tiles[is_dense][nonzero >> CELL_BITS] << CELL_BITS | nonzero & _CELL

    sparse = np.sort(addresses[~in_dense])
    run_starts = np.flatnonzero(np.diff(sparse, prepend=-1))
    return np.append(dense, sparse[run_starts]), np.append(
        counters[nonzero], np.diff(run_starts, append=len(sparse))
    )
