"""Column expressions for gene symbols and gene-expression values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_FACTOR = 10_000.0
SCALE_CAP = 10.0
MITO_PATTERN = "^MT-"


def normalize_gene_symbol(symbol: Column) -> Column:
    """Replace underscores in a gene symbol with dashes to match the feature naming convention."""
    return F.translate(symbol, "_", "-")


def gene_symbol_matches(symbol: Column, pattern: str = MITO_PATTERN) -> Column:
    """Check whether the normalized symbol matches a case-sensitive regex. The default matches mitochondrial genes."""
    return normalize_gene_symbol(symbol).rlike(pattern)


def normalize_counts(
    umis: Column, total: Column, scale_factor: float = SCALE_FACTOR
) -> Column:
    """Scale UMI counts to `scale_factor` per cell. Dividing first ensures equal fractions give identical doubles."""
    return F.coalesce(F.try_divide(umis, total), F.lit(0.0)) * scale_factor


def log_level(
    umis: Column, total: Column, scale_factor: float = SCALE_FACTOR
) -> Column:
    """Return the log-normalized expression, or 0 for a null count or an empty cell."""
    return F.log1p(normalize_counts(umis, total, scale_factor))


def standardised(
    value: Column, mean: Column, sd: Column, max_value: float = SCALE_CAP
) -> Column:
    """Return the z-score clipped at `max_value` with no lower bound, or 0 for a zero-variance feature."""
    return F.when(sd > 0, F.least((value - mean) / sd, F.lit(max_value))).otherwise(0.0)


def log_total_counts(total: Column) -> Column:
    """Return the natural log of a cell's total count, or null for an empty cell."""
    return F.when(total > 0, F.log(total))
