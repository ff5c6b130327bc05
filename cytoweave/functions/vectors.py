"""Column expressions for numeric values and coordinate vectors stored as ``array`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Returns false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_valid_vector(vector: Column, length: int) -> Column:
    """Check whether the vector has exactly `length` elements, all of them finite."""
    return (F.size(vector) == length) & F.forall(vector, is_finite)


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether the vector has at least one non-zero element."""
    return F.exists(vector, lambda number: number != 0)


def truncate_vector(vector: Column, n_dims: int | Column) -> Column:
    """Return the first `n_dims` elements, or the whole vector if it is shorter."""
    return F.slice(vector, 1, n_dims)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, number: acc + number)


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is returned unchanged."""
    norm = F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, number: acc + number * number)
    )
    norms = F.array_repeat(norm, F.size(vector))
    return F.zip_with(
        vector,
        norms,
        lambda number, divisor: F.coalesce(F.try_divide(number, divisor), F.lit(0.0)),
    )
