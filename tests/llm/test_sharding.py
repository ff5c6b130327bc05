import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoweave.llm import sharding
from cytoweave.llm.sharding import (
    draw_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import documents, make_edge_case_rows, count_rows_by

PLACEMENT_COLUMNS = "row.doc_id", "row.text", "shard", "slot"


@pytest.mark.parametrize("n_plain, n_shards", [(3000, 8), (0, 40), (100, 1)])
def test_shards_have_exact_sizes_and_contiguous_slots_regardless_of_row_order(
    spark, n_plain, n_shards
):
    rows = [
        (doc_id, "hot" if doc_id % 3 else str(doc_id)) for doc_id in range(n_plain)
    ] + make_edge_case_rows()
    placements = count_rows_by(
        shuffle_into_shards(documents(spark, rows), n_shards), *PLACEMENT_COLUMNS
    )
    assert Counter(placement[:2] for placement in placements) == Counter(
        row[:2] for row in rows
    )
    assert {placement[2:] for placement in placements} == {
        (i % n_shards, i // n_shards) for i in range(len(rows))
    }
    assert (
        count_rows_by(
            shuffle_into_shards(documents(spark, rows[::-1]).repartition(3), n_shards),
            *PLACEMENT_COLUMNS,
        )
        == placements
    )


def test_shuffle_is_uniform_with_few_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_BLOCKS", 4)
    docs = documents(spark, [(doc_id, "") for doc_id in range(8000)])
    shuffled_dfs = [
        shuffle_into_shards(docs, 2, "doc_id", seed=seed).orderBy("shard", "slot")
        for seed in (0, 1)
    ]
    first_order, second_order = (
        df.select("row.doc_id").toPandas()["doc_id"].to_numpy() for df in shuffled_dfs
    )
    for left, right in (
        (first_order, np.arange(8000)),
        (first_order, np.roll(first_order, 1)),
        (first_order, second_order),
    ):
        contingency_table = np.bincount(left // 800 * 10 + right // 800, minlength=100)
        assert 40 < np.sum((contingency_table - 80) ** 2 / 80) < 135


def test_draws_follow_hypergeometric_distribution_and_support_large_counts():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 2, 4])
    frequencies = Counter(
        tuple(draw_without_replacement(rng, counts, 4)) for _ in range(10_000)
    )
    for sample, frequency in frequencies.items():
        assert frequency / 10_000 == pytest.approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(9, 4), abs=0.02
        )
    assert draw_without_replacement(rng, np.full(1000, 10**9), 10**11).sum() == 10**11


def test_written_shards_contain_all_rows_and_empty_input_gives_empty_output(
    spark, tmp_path
):
    shuffled_df = shuffle_into_shards(documents(spark, make_edge_case_rows()), 3)
    write_shards(shuffled_df, str(tmp_path / "shards"))
    assert count_rows_by(
        spark.read.parquet(str(tmp_path / "shards")), *PLACEMENT_COLUMNS
    ) == count_rows_by(shuffled_df, *PLACEMENT_COLUMNS)
    assert shuffle_into_shards(documents(spark, []), 8).isEmpty()


def test_placements_match_applying_allocation_matrix_sequentially(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_BLOCKS", 6)
    docs = documents(spark, [(doc_id, str(doc_id % 7)) for doc_id in range(200)])
    blocks = [[] for _ in range(6)]
    for row_hash, doc_id in sorted(
        docs.select(F.xxhash64(F.lit(0), "doc_id", "text"), "doc_id").collect()
    ):
        blocks[row_hash % 6].append((row_hash, len(blocks[row_hash % 6]), doc_id))
    ranked_df = spark.createDataFrame(
        [row for block in blocks for row in block],
        "lot bigint, rank bigint, doc_id bigint",
    )
    sort_key_by_id = dict(
        ranked_df.select("doc_id", F.xxhash64("lot", "rank")).collect()
    )

    allocation_df = sharding._build_allocation_matrix(
        spark, np.array([len(block) for block in blocks]), 3, 0
    )
    segments = defaultdict(list)
    for block, first_rank, shard, first_slot in sorted(
        allocation_df.collect(), reverse=True
    ):
        segments[shard, first_slot] += [
            doc_id for *_, doc_id in blocks[block][first_rank:]
        ]
        del blocks[block][first_rank:]
    assert not any(blocks) and [len(segments[key]) for key in sorted(segments)] == [
        34,
        33,
        34,
        33,
        33,
        33,
    ]
    expected = {
        (doc_id, shard, slot): 1
        for (shard, first_slot), doc_ids in segments.items()
        for slot, doc_id in enumerate(
            sorted(doc_ids, key=sort_key_by_id.get), first_slot
        )
    }
    assert (
        count_rows_by(shuffle_into_shards(docs, 3), "row.doc_id", "shard", "slot")
        == expected
    )
