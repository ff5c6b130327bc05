"""Join the corpus to a large lookup table that few rows match, using only built-in DataFrame operations."""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.runtime import fits_broadcast, join_skewed, materialize

FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def selective_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left_semi"] = "inner",
) -> DataFrame:
    """Join `df` with `table` on `key`, which must have the same type in both. Null keys never match.

    `table` is broadcast if its measured size allows. Otherwise, only rows that pass `bloom_prefilter` are shuffled.
    """
    lookup = materialize(table)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return join_skewed(
        materialize(bloom_prefilter(df, lookup, key)), lookup, [key], how
    )


def bloom_prefilter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return all rows of `df` whose `key` is in `table`, plus some false positives, without shuffling `df`.

    The keys are hashed into a blocked Bloom filter of at most `FILTER_WORDS` 64-bit words, regardless of key count.
    The false positive rate is about 1 in 70 with five million keys and 1 in 5 with twenty million.
    """
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = table.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
