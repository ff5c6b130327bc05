"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric allocation matrix.

Rows are hashed into blocks, and each shard is split into segments of consecutive slots. The number of rows each block
sends to each segment is sampled from the distribution a uniform permutation of all rows would produce. Each block is
permuted and split by these counts, the slices are sent to their segments, and each segment is permuted again. No task
holds more than one block or segment, regardless of the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, map_rows
from cytoweave.llm.documents import doc_id, text_or_empty

BLOCK_ROWS = 250_000
MIN_BLOCKS = 512


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, *carried: Column | str, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    The `carried` columns (all by default) are nested in a ``row`` struct, so they cannot collide with output columns.
    Shard sizes differ by at most one, with the larger shards first; with fewer rows than shards, the last are empty.
    The result depends on the ids, texts and `seed`, not on row order or partitioning, so task retries are
    deterministic. Nulls and texts of any length are handled like other values. Rows with the same id and text get
    separate slots. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_blocks = max(MIN_BLOCKS, math.ceil(docs.count() / BLOCK_ROWS))
    shuffle_key = F.xxhash64(F.lit(seed), doc_id(), text_or_empty())
    rows = docs.select(shuffle_key.alias("lot"), F.struct(*carried or "*").alias("row"))
    rows = rows.withColumn("block", F.pmod("lot", F.lit(n_blocks)))
    block_sizes = np.zeros(n_blocks, np.int64)
    for block, size in rows.groupBy("block").count().collect():
        block_sizes[block] = size

    # Union the matrix entries with their block's rows and forward-fill: a row uses the last entry at or before its rank.
    combined = rows.unionByName(
        _build_allocation_matrix(docs.sparkSession, block_sizes, n_shards, seed),
        allowMissingColumns=True,
    )
    block_window = Window.partitionBy("block")
    is_data_row = F.col("lot").isNotNull()
    rank = (
        F.row_number().over(
            block_window.orderBy(
                is_data_row.desc(), "lot", F.xxhash64(F.to_json("row"))
            )
        )
        - 1
    )
    ranked = combined.withColumn("rank", F.coalesce("first_rank", rank))
    fill_window = block_window.orderBy("rank", is_data_row).rowsBetween(
        Window.unboundedPreceding, 0
    )
    assigned = ranked.withColumns(
        {name: F.last(name, True).over(fill_window) for name in ("shard", "first_slot")}
    ).filter(is_data_row)
    position = F.row_number().over(
        Window.partitionBy("shard", "first_slot").orderBy(
            F.xxhash64("lot", "rank"), "rank"
        )
    )
    return assigned.select(
        "shard", (F.col("first_slot") + position - 1).alias("slot"), "row"
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write `shuffle_into_shards` output to ``path/shard=N`` as Parquet files sorted by slot. `path` must not exist."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample from a multivariate hypergeometric distribution without NumPy's limit of one billion items.

    Each item is selected with equal probability, and any shortfall or excess is corrected the same way. No step favours
    any item, so all subsets of the requested size are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _allocate_slots(
    rng: np.random.Generator, sizes: np.ndarray, free_slots: np.ndarray
) -> Iterator[np.ndarray]:
    """For each of `sizes`, yield the number of slots allocated from each segment's `free_slots`."""
    for size in sizes:
        allocated = draw_without_replacement(rng, free_slots, size)
        free_slots = free_slots - allocated
        yield allocated


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _build_allocation_matrix(
    spark: SparkSession, block_sizes: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return the non-zero entries: rows of ``block`` from ``first_rank`` on go to segment (``shard``, ``first_slot``).

    The driver samples only the totals for bands of blocks; executors split each band's allocation among its blocks.
    """
    segments_per_shard = math.ceil(len(block_sizes) / n_shards)
    segment_sizes = np.array(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(block_sizes.sum(), n_shards)
        ]
    )
    first_slots = (np.cumsum(segment_sizes, axis=1) - segment_sizes).ravel()
    n_bands = math.ceil(len(block_sizes) ** (1 / 3))
    band_offsets = np.cumsum([0, *_split_evenly(len(block_sizes), n_bands)])
    sizes = [block_sizes[start:end] for start, end in pairwise(band_offsets)]
    band_allocations = list(
        _allocate_slots(
            np.random.default_rng([seed, 0]),
            np.array([band.sum() for band in sizes]),
            segment_sizes.ravel(),
        )
    )

    def allocate_blocks(bands: Iterator[Columns]) -> Iterator[dict]:
        for band in bands:
            block_allocations = _allocate_slots(
                np.random.default_rng([seed, 1, band.first]), band.sizes, band.share
            )
            for block, counts in enumerate(block_allocations, band.first):
                nonzero = np.flatnonzero(counts)
                first_ranks = np.cumsum(counts[nonzero]) - counts[nonzero]
                yield {
                    "block": block,
                    "first_rank": first_ranks,
                    "shard": nonzero // segments_per_shard,
                    "first_slot": first_slots[nonzero],
                }

    bands = spark.createDataFrame(
        pa.table(
            {"first": band_offsets[:-1], "sizes": sizes, "share": band_allocations}
        )
    )
    return map_rows(
        bands.repartition(n_bands),
        allocate_blocks,
        "block bigint, first_rank bigint, shard int, first_slot bigint",
    )
