"""Test collocation mining against a brute-force n-gram count in pure Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cytoweave.llm import queries
from cytoweave.llm.collocations import collocations, min_score_split
from cytoweave.llm.pair_tiles import (
    CELL_BITS,
    DENSE_OCCURRENCES,
    count_pairs,
    encode_pair_addresses,
    decode_pair_address,
)

COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
]


def brute_force_collocations(rows, min_count, max_words=5, percent=100):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    expected = []
    for lang, freq in counts.items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        frequent = [
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        ]
        subphrases = (
            (w, w[i:j])
            for w in frequent
            for i in range(len(w))
            for j in range(i + 2, len(w) + 1)
        )
        nested = {
            sub
            for phrase, sub in subphrases
            if sub != phrase and 100 * freq[phrase] >= percent * freq[sub]
        }
        scored = []
        for words in set(frequent) - nested:
            score, k = min(
                (1000 * freq[words] * n // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            scored.append(
                (
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    n,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return sorted(expected)


def collect_collocations(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, text string")
    conflicting_df = docs.selectExpr(
        "*",
        "NULL AS doc_id",
        *(f"1 AS {name}" for name in ("count", "block", "phrase", "id")),
    )
    return sorted(collocations(conflicting_df, **options).select(*COLUMNS).collect())


def test_counts_pairs_in_dense_and_sparse_tiles(spark):
    left, right = np.random.default_rng(0).zipf(1.2, size=(2, 100_000)) % 2**31
    addresses = encode_pair_addresses(left, right)
    occupancy = np.unique(addresses >> CELL_BITS, return_counts=True)[1]
    assert occupancy.min() < DENSE_OCCURRENCES < occupancy.max()
    keys, counts = count_pairs(addresses)
    pairs = spark.createDataFrame(pa.table({"key": keys, "n": counts})).select(
        *decode_pair_address(F.col("key")), "n"
    )
    assert sorted(pairs.collect()) == sorted(
        (*pair, n) for pair, n in Counter(zip(left, right)).items()
    )


def test_matches_hand_computed_example(spark):
    rows = [
        ("en", "New York City. new york city, NEW\tYORK"),
        ("en", "york. city"),
        (None, "a a a"),
        ("en", None),
    ]
    assert collect_collocations(spark, rows, min_count=2) == [
        ("en", 1, "new york", 3, 3, 4, 10, 2500),
        ("en", 2, "new york city", 2, 3, 3, 10, 2222),
        ("und", 1, "a a", 2, 3, 3, 3, 666),
    ]


def test_edge_case_texts_across_many_blocks_without_broadcasts(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("cytoweave.llm.collocations.LANE_OCCURRENCES", 4000)
    rng = np.random.default_rng(1)
    words = ["a", "B", "É", "é", "東京", "\U0001f600", "\uffee", "x\u00a0y"]
    words += ["\x00", "a.", ",", "\t", "b\r", "c\x0bd", "\x1f"]
    langs = [None, "und", "en", "", "EN"]
    texts = [
        " ".join(words[i] for i in rng.zipf(1.4, n) % len(words))
        for n in rng.integers(90, size=200)
    ]
    rows = [(langs[i % 5], text) for i, text in enumerate(texts)]
    rows += [("en", "one two three four five six seven")] * 70 + [
        ("en", "a b " * 40_000),
        ("de", ""),
        ("fr", None),
    ]
    assert collect_collocations(
        spark, rows, min_count=3, nested_percent=80, block_bytes=700
    ) == brute_force_collocations(rows, 3, percent=80)


def test_empty_input_returns_no_phrases(spark):
    assert collect_collocations(spark, [], max_words=3) == []


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 10**13 + 1
    n = 10**15 + 7
    left_counts = [10**14 + 3, 10**14 + 4]
    right_counts = [3 * 10**14 + 1, 3 * 10**14 + 1]
    near_integer_expr = min_score_split(
        F.lit(10**15 - 1), F.lit(10**15 + 1), F.lit([10**15]), F.lit([10**15])
    )
    split, near_integer = (
        spark.range(1)
        .select(
            min_score_split(*map(F.lit, (count, n, left_counts, right_counts))),
            near_integer_expr,
        )
        .first()
    )
    assert (
        split
        == (
            1000 * count * n // (left_counts[0] * right_counts[0]),
            1,
            left_counts[0],
            right_counts[0],
        )
        and near_integer.score == 999
    )


def test_top_phrases_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    result = queries.top_phrases(spark, data_dir)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result.dtypes} == {"string", "bigint"}
    expected = [
        row
        for row in brute_force_collocations(zip(docs["lang"], docs["text"]), 100)
        if row[1] <= 2000
    ]
    assert expected and sorted(result.collect()) == expected
