"""Small helpers for building column lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each named column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def each_below(count: Column | int) -> Column:
    """Explode into one row per integer from 0 to `count` - 1. `count` must be at least 1."""
    return F.explode(F.sequence(long_zero(), F.lit(count) - 1))


def long_zero() -> Column:
    """Return a bigint literal 0, used as the unit id of an unsplit dataset and as the first bucket or tile index."""
    return F.lit(0).cast("bigint")


def get_type_ddl(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column].dataType.simpleString()


def get_schema_ddl(df: DataFrame, columns: Iterable[str]) -> str:
    """Return the schema of the given columns as a DDL string."""
    return ", ".join(f"`{column}` {get_type_ddl(df, column)}" for column in columns)
