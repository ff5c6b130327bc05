from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoweave.llm.mixing import interleave_documents, weights_by_source, plan_mixture
from cytoweave.llm.queries import plan_standard_mixture
from cytoweave.runtime import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    count_rows_by,
)

SOURCES = ["big"] * 6 + ["Zulu", "ärger", "\uff5e", "🙂", None]
ROWS = [
    (i, make_random_text(5 + i * 37 % 900, i), SOURCES[i % 11]) for i in range(330)
] + make_edge_case_rows()


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(spaced_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return (
                capped
                | {source: scale * weight for source, weight in uncapped.items()},
                capped,
            )
        capped |= newly_capped


@pytest.fixture(scope="module")
def mixture(spark):
    return plan_standard_mixture(documents(spark, ROWS))


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().collect()


def test_each_source_meets_its_redistributed_target(usage):
    targets, capped = compute_expected_targets(ROWS)
    assert 0 < len(capped) < len(targets)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (i, len(spaced_words(t))) for i, t, _ in ROWS
    )
    sampled_words = Counter()
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_plan_is_independent_of_row_order_and_partitioning(spark, usage):
    reordered_usage = plan_standard_mixture(
        documents(spark, ROWS[::-1]).repartition(5)
    ).usage()
    assert count_rows_by(reordered_usage) == Counter(map(tuple, usage))


def test_documents_appear_once_per_sampled_epoch(spark, mixture, usage):
    docs = documents(spark, ROWS)
    mixed_df = mixture.documents(docs)
    assert mixed_df.columns == docs.columns
    doc_counts = count_rows_by(mixed_df, "doc_id")
    for row in usage:
        if row.doc_id in range(330):
            assert doc_counts[row.doc_id,] == -(-row.taken // row.size)


def test_slots_and_word_counts_match_sequential_schedule(mixture):
    shuffle_keys = (
        F.xxhash64(F.lit(0), F.lit(epoch), "doc_id", "text_hash") for epoch in (0, 1)
    )
    rows, streams, block_sources = (
        mixture.rows.withColumn("draws", F.array(*shuffle_keys)).collect(),
        {},
        [],
    )
    for source, target in sorted(
        compute_expected_targets(ROWS)[0].items(),
        key=lambda item: (item[0] is None, item[0]),
    ):
        source_rows = [row for row in rows if row.source == source]
        epoch_rows = sorted(
            (epoch, row.draws[epoch], row.row_no, row.size)
            for row in source_rows
            for epoch in (0, 1)
        )
        streams[source] = [
            row_no for *_, row_no, size in epoch_rows for _ in range(size)
        ][: int(target + 0.5)]
        block_sources += [source] * -(-len(streams[source]) // 2048)
    expected = Counter()
    n_bits = len(block_sources).bit_length()
    for slot in range(2**n_bits):
        if (block_idx := int(f"{slot:0{n_bits}b}"[::-1], 2)) < len(block_sources):
            expected.update(
                (slot, row_no) for row_no in streams[block_sources[block_idx]][:2048]
            )
            del streams[block_sources[block_idx]][:2048]
    assert {
        row[:2]: row[2]
        for row in mixture.pieces.groupBy("slot", "row_no").sum("n_words").collect()
    } == expected


def test_sources_with_null_and_duplicate_ids_meet_targets_and_are_interleaved(spark):
    rows = [(i, make_random_text(20, i), "a") for i in range(300)]
    rows += [(None, make_random_text(20, 300 + i), "b") for i in range(300)] + [
        (1000, make_random_text(20, 1000), "c")
    ] * 300
    docs = documents(spark, rows)
    mixed_df = materialize(plan_standard_mixture(docs).documents(docs))
    assert count_rows_by(mixed_df, "source") == {("a",): 600, ("b",): 250, ("c",): 500}

    stream = (
        interleave_documents(mixed_df, block_words=40).toPandas().sort_values("place")
    )
    assert stream["place"].is_unique and Counter(zip(stream["text"])) == count_rows_by(
        mixed_df, "text"
    )
    for source_mask, size in (
        (stream["doc_id"] < 300, 600),
        (stream["doc_id"].isna(), 250),
        (stream["doc_id"] > 300, 500),
    ):
        assert np.abs(source_mask.cumsum() - size / 1350 * np.arange(1, 1351)).max() < 8
    assert stream.query("doc_id < 300")["doc_id"][:300].is_unique


def test_every_stream_prefix_matches_source_weights_and_blocks_are_full(spark):
    rows = [(i, make_random_text(50, i), "abcd"[i % 4]) for i in range(800)]
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    pieces = plan_mixture(
        documents(spark, rows), weights_by_source(weights), share=0.5, block_words=20
    ).pieces
    slots = (
        pieces.groupBy("slot", "source")
        .agg(F.sum("n_words").alias("n_words"))
        .orderBy("slot")
        .toPandas()
    )
    assert (
        len(slots) == 1000 and slots["slot"].is_unique and set(slots["n_words"]) == {20}
    )
    for source, weight in weights.items():
        assert (
            np.abs(
                (slots["source"] == source).cumsum() - weight * np.arange(1, 1001)
            ).max()
            < 4
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mixture(spark, rows):
    mixture = plan_standard_mixture(documents(spark, rows))
    assert count_rows_by(mixture.usage(), "target", "taken") == Counter(
        {(0.0, 0): len(rows)}
    )
    assert mixture.documents(documents(spark, rows)).isEmpty()
