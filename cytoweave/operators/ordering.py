"""Row numbering, top-N and exact quantiles without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.runtime import Lookup, materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition id in the bits above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Number all rows from `start` in the given order, which should have no ties.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    offset = F.lit(start)
    if len(sorted_df.inputFiles()) > 1:
        partition_id = F.shiftright(name, _ROW_BITS).cast("int")
        sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
        )
        offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            partition_id
        ]
    return sorted_df.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group from `start`. A large group is spread over many tasks."""
    numbered = with_row_number(df, [*by, *order_by], name)
    group_offsets = Lookup(numbered.groupBy(*by).agg(F.min(name).alias("_first")), by)
    return (
        group_offsets.attach(numbered)
        .withColumn(name, F.col(name) - F.col("_first") + start)
        .drop("_first")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return each group's first `n` rows with a 1-based rank. For small `n`, Spark limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(F.col(name) <= n)


def compute_exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    row_key: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one column per entry of `quantiles`.

    The values are numbered in sorted order and each group looks up the few positions it needs. `row_key` breaks
    ties, so that a very common value, such as zero, is also spread over tasks.
    """
    values = df.select(*by, value, *row_key).filter(F.col(value).isNotNull())
    ordered = with_row_number(values, [*by, value, *row_key], "position")
    group_ranges = ordered.groupBy(*by).agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )

    lookups = []
    for name, probability in quantiles.items():
        offset = probability * (F.col("n") - 1)
        fraction = (offset - F.floor(offset)).alias("fraction")
        for index in (F.floor(offset), F.ceil(offset)):
            lookups.append(
                F.struct(
                    F.lit(name).alias("quantile"),
                    fraction,
                    (F.col("first") + index).alias("position"),
                )
            )
    bounds = group_ranges.select(*by, F.inline(F.array(*lookups))).join(
        ordered.select("position", value), "position"
    )

    def interpolate(name: str) -> Column:
        is_quantile = F.col("quantile") == name
        low = F.min(F.when(is_quantile, F.col(value)))
        high = F.max(F.when(is_quantile, F.col(value)))
        return (
            low + (high - low) * F.max(F.when(is_quantile, F.col("fraction")))
        ).alias(name)

    return bounds.groupBy(*by).agg(*map(interpolate, quantiles))


def sampling_hash(row_key: Sequence[str], seed: int = 0) -> Column:
    """Return the row hash used by `sample_deterministically`, which selects the lowest values."""
    return F.xxhash64(F.lit(seed), *row_key)


def sample_deterministically(
    df: DataFrame, by: Sequence[str], row_key: Sequence[str], n: int, seed: int = 0
) -> DataFrame:
    """Sample `n` rows per group, or all rows of a smaller group. For a given seed, only the group's keys matter.

    The rows with the lowest hashes are selected. Only about the lowest 2n + 200 of a group are ranked, a margin of
    more than twenty standard deviations, so a large group is never shuffled in full.
    """
    sizes = Lookup(df.groupBy(*by).agg(F.count("*").alias("_size")), by)
    row_hash = sampling_hash(row_key, seed)
    candidates = sizes.attach(df).filter(
        (row_hash / 2.0**64 + 0.5) * F.col("_size") <= 2 * n + 200
    )
    return top_n_per_group(candidates, by, [row_hash, *row_key], n, "_rank").drop(
        "_size", "_rank"
    )
