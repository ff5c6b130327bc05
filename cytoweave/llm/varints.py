"""Varint and delta encoding of integer rows as ``binary`` columns, to reduce shuffle size.

Small or closely spaced ascending values take one or two bytes each. A value is written seven bits at a time, least
significant first, with the continuation bit set on every byte except the last (unsigned LEB128).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cytoweave.llm.words import concat_ranges

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS
_SIZE_LIMITS = 1 << _PAYLOAD_BITS * np.arange(1, 9)


def to_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Varint-encode `values`, all in [0, 2 ** 63), as a binary column with `lengths` consecutive values per row."""
    sizes = np.searchsorted(_SIZE_LIMITS, values, "right") + 1
    ends = np.cumsum(sizes)
    shifts = _PAYLOAD_BITS * concat_ranges(0, sizes)
    data = (np.repeat(values.astype(np.int64), sizes) >> shifts).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    data[ends - 1] -= _CONTINUATION_BIT
    offsets = np.append(0, ends)[np.append(0, np.cumsum(lengths))]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def from_varints(rows: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_varints` into values and row lengths."""
    data = np.frombuffer(b"".join(rows), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT) + 1
    sizes = np.diff(ends, prepend=0)
    values = np.add.reduceat(
        (data % _CONTINUATION_BIT).astype(np.int64)
        << _PAYLOAD_BITS * concat_ranges(0, sizes),
        ends - sizes,
    )
    return values, np.diff(
        np.searchsorted(ends, np.cumsum([len(row) for row in rows]), "right"), prepend=0
    )


def to_gaps(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Delta-encode values that are ascending within each row, and write the deltas with `to_varints`."""
    return to_varints(
        np.where(concat_ranges(0, lengths) == 0, values, np.diff(values, prepend=0)),
        lengths,
    )


def from_gaps(rows: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_gaps` into values and row lengths."""
    deltas, lengths = from_varints(rows)
    # The prefix sum over all rows may overflow, but the subtraction cancels the wraparound.
    prefix_sums = np.append(0, np.cumsum(deltas))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(lengths) - lengths], lengths),
        lengths,
    )
