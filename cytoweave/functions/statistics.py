"""Statistical column expressions that are not built into Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300
WORD_BITS = 64
PAGE_BITS = 512


def log_two_sided_p(z: Column) -> Column:
    """Return the natural log of the two-sided standard normal p-value, which stays finite even for very large `z`.

    The p-value is erfc(|z|/sqrt(2)), computed with a power series near zero and a continued fraction in the tails.
    """

    def log_erfc(x: Column) -> Column:
        series = F.aggregate(
            F.sequence(F.lit(40), F.lit(1)),
            F.lit(1.0),
            lambda acc, j: 1 + acc * 2 * x * x / (2 * j + 1),
        )
        continued_fraction = F.aggregate(
            F.sequence(F.lit(60), F.lit(1)), x, lambda acc, j: x + j / 2 / acc
        )
        series_log_p = F.log1p(-2 / math.sqrt(math.pi) * x * F.exp(-x * x) * series)
        return F.when(x < 2, series_log_p).otherwise(
            -x * x - F.log(math.sqrt(math.pi) * continued_fraction)
        )

    # Wrap the argument in a one-element array so it is evaluated once instead of once per term.
    return F.transform(F.array(F.abs(z) / math.sqrt(2)), log_erfc)[0]


def neg_log10(log_p: Column) -> Column:
    """Convert ln(p) to -log10(p)."""
    return F.abs(log_p) / math.log(10)


def bonferroni(neg_log10_p: Column, n_tests: Column) -> Column:
    """Return the Bonferroni-adjusted p-value min(1, p * n_tests), or 0 if it is below `MIN_P_VALUE`."""
    adjusted_p = F.pow(F.lit(10.0), F.least(F.log10(n_tests) - neg_log10_p, F.lit(0.0)))
    return F.when(adjusted_p < MIN_P_VALUE, 0.0).otherwise(adjusted_p)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation, or null for fewer than two rows or a constant column."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def sparse_variance(value: Column, n_cells: Column) -> Column:
    """Aggregate function: return the sample variance of `n_cells` values, where only non-zero values have rows.

    Adds the variance within the stored values to the variance between them and the implicit zeros, which avoids
    catastrophic cancellation.
    """
    n_stored = F.count(value)
    between_variance = F.try_divide(n_cells - n_stored, n_cells) * F.pow(
        F.avg(value), 2
    )
    return F.try_divide(n_stored * (F.var_pop(value) + between_variance), n_cells - 1)


def bitmap_page(value: Column) -> Column:
    """Return the index of the bitmap page containing `value`. Each page covers `PAGE_BITS` consecutive integers."""
    return F.shiftright(value, PAGE_BITS.bit_length() - 1)


def count_distinct_in_page(value: Column) -> Column:
    """Aggregate function: return the exact distinct count within one `bitmap_page`, using a small fixed-size bitmap."""
    offset = F.pmod(value, F.lit(PAGE_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset % WORD_BITS)
    word_conditions = (
        offset.between(start, start + WORD_BITS - 1)
        for start in range(0, PAGE_BITS, WORD_BITS)
    )
    return sum(
        F.bit_count(F.bit_or(F.when(in_word, bit_mask).otherwise(0)))
        for in_word in word_conditions
    )
