"""Column expressions for tissue coordinates stored in the ``x`` and ``y`` columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cytoweave.functions.vectors import is_finite

Point = tuple[float, float]


def has_finite_coordinates() -> Column:
    """Check whether both coordinates are finite."""
    return is_finite(F.col("x")) & is_finite(F.col("y"))


def finite_points() -> Column:
    """Zip the ``x`` and ``y`` array columns and keep the points where both coordinates are finite."""
    return F.filter(
        F.arrays_zip("x", "y"),
        lambda point: is_finite(point["x"]) & is_finite(point["y"]),
    )


def finite_coordinate(axis: str) -> Column:
    """Return the coordinate if it is finite, otherwise null so that no comparison with it is true."""
    return F.when(is_finite(F.col(axis)), F.col(axis))


def is_above_line(point_a: Point, point_b: Point) -> Column:
    """Check whether ``y`` is above the line through two points. Avoids division, so integers compare exactly."""
    (left_x, left_y), (right_x, right_y) = sorted([point_a, point_b])
    if left_x == right_x:
        raise ValueError("The line must not be vertical; compare x directly instead.")
    neg_dy, dx = left_y - right_y, right_x - left_x
    return (
        neg_dy * finite_coordinate("x") + dx * finite_coordinate("y")
        > neg_dy * left_x + dx * left_y
    )


def grid_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based index of `value` among `n_bins` equal-width bins from `low` to `high`; 0 if low == high."""
    scaled = F.coalesce(F.try_divide(n_bins * (value - low), high - low), F.lit(0.0))
    return F.floor(F.least(scaled, F.lit(n_bins - 1.0))).cast("int")


def hilbert_index(bin_x: Column, bin_y: Column, bits: int) -> Column:
    """Return a bin's Hilbert curve index on a grid of side 2**bits. Contiguous index ranges are spatially compact."""

    @F.arrow_udf("bigint")
    def compute_index(bins_x: pa.Array, bins_y: pa.Array) -> pa.Array:
        x, y = (bins.fill_null(0).to_numpy() for bins in (bins_x, bins_y))
        index = np.zeros(len(x), np.int64)
        for bit in reversed(range(bits)):
            x_bit, y_bit = x >> bit & 1, y >> bit & 1
            index = 4 * index + (3 * x_bit ^ y_bit)
            # In the two lower quadrants, the curve is reflected across the diagonal or the anti-diagonal.
            x, y = np.where(y_bit, x, y ^ -x_bit), np.where(y_bit, y, x ^ -x_bit)
        return pa.array(index, mask=bins_x.is_null().to_numpy(zero_copy_only=False))

    return compute_index(bin_x, bin_y)
