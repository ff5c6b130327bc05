import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cytoweave.llm import near_dedup
from cytoweave.llm.components import connected_components
from cytoweave.llm.minhash import MinHashSettings
from cytoweave.llm.near_dedup import drop_near_duplicates, near_duplicates
from cytoweave.llm.queries import NEAR_DUPLICATE_SETTINGS
from cytoweave.llm.words import WHITESPACE_LOWER_TABLE, split_words
from tests.llm.corpora import (
    COLLIDING_WORDS,
    ascii_lower,
    documents,
    replace_random_words,
    id_order,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    count_rows_by,
    sliding_windows,
)


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components


def brute_force_near_dedup(rows, settings):
    word_lists = [spaced_words(ascii_lower(row[1])) for row in rows]
    threshold = Fraction(str(settings.threshold))
    shingle_sets = [
        (
            set(sliding_windows(words, min(len(words), settings.shingle_words)))
            if words
            else set()
        )
        for words in word_lists
    ]
    edges = []
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (overlap := len(left_set & right_set)) and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            edges.append((left, right))
    component_ids = [
        min((rows[member][0] for member in component), key=id_order)
        for component in find_connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def make_near_duplicate_corpus():
    """Build a shuffled corpus of near-duplicates.

    Includes variants above and below the similarity threshold, a chain of cumulative edits, pairs at the
    threshold boundary and short edge-case texts.
    """
    texts = [
        replace_random_words(make_random_text(120, seed % 3), seed % 7, seed)
        for seed in range(150)
    ] + [make_random_text(150, 50)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 2, 1000 + step))
    texts += [
        " ".join(make_random_text(102, 60).split()[:n_words]) for n_words in (102, 87)
    ]
    texts += [
        " ".join(make_random_text(102, 61).split()[:n_words]) for n_words in (102, 86)
    ]
    texts += [
        "One Two",
        "one\ttwo",
        "two one",
        "one",
        "ÄB",
        "äb",
        "go go go go",
        "go go go go go go go",
    ]
    texts += [*COLLIDING_WORDS, "{0} a b {1} a b".format(*COLLIDING_WORDS), "one  two "]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    assert count_rows_by(
        near_duplicates(documents(spark, rows), NEAR_DUPLICATE_SETTINGS)
    ) == brute_force_near_dedup(rows, NEAR_DUPLICATE_SETTINGS)


def test_small_blocks_and_shuffle_joins_match_brute_force(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 4)
    assert count_rows_by(
        near_duplicates(documents(spark, make_near_duplicate_corpus()))
    ) == brute_force_near_dedup(make_near_duplicate_corpus(), MinHashSettings())


@pytest.fixture
def n_seats(monkeypatch):
    """Record the input row count of each `_join_tiles` call, using a block size of 50 sets."""
    join_tiles, counts = near_dedup._join_tiles, []
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 50)
    monkeypatch.setattr(
        near_dedup,
        "_join_tiles",
        lambda *args: counts.append(args[0].count()) or join_tiles(*args),
    )
    return counts


def test_large_cluster_avoids_quadratic_self_join(spark, n_seats):
    rows = [
        (i, replace_random_words(make_random_text(300, 0), 1, i)) for i in range(2000)
    ]
    assert count_rows_by(near_duplicates(documents(spark, rows)), "component_id") == {
        (0,): 2000
    }
    assert sum(n_seats) < 2 * len(rows)


def test_near_misses_of_large_cluster_avoid_quadratic_join_and_keep_their_edges(
    spark, n_seats
):
    def make_variant(seed, n_edits):
        words = make_random_text(300, 0).split()
        for position in random.Random(seed).sample(range(10, 290, 5), n_edits):
            words[position] = f"edit{seed}"
        return " ".join(words)

    texts = [
        make_variant(0, 0),
        *(make_variant(i, 1 if i < 400 else 7) for i in range(1, 1000)),
    ]
    texts += [replace_random_words(text, 1, 0) for text in texts[-10:]]
    rows = list(enumerate(texts))
    component_ids = dict(
        near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert [component_ids[doc_id] for doc_id, _ in rows] == [0] * 400 + [
        *range(400, 1000),
        *range(990, 1000),
    ]
    assert sum(n_seats) < 2 * len(rows)


def test_keeps_one_row_per_component(spark):
    text = make_random_text(200, 1)
    rows = [
        (7, replace_random_words(text, 1, 1)),
        (3, text),
        (3, text),
        (None, text),
        (9, make_random_text(200, 2)),
        (10, None),
        (11, ""),
    ]
    deduped_df = drop_near_duplicates(docs := documents(spark, rows))
    assert deduped_df.columns == docs.columns
    assert count_rows_by(deduped_df, "doc_id") == {(3,): 1, (9,): 1, (10,): 1, (11,): 1}


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_collisions_are_binomial_and_min_collisions_bounds_false_negative_rate():
    collisions = []
    for seed in range(400):
        words = make_random_text(102, seed, 10**9).split()
        texts = pa.array([" ".join(words), " ".join(words[:87])])
        left_hashes, right_hashes = NEAR_DUPLICATE_SETTINGS.shingle_hashes(
            split_words(texts, WHITESPACE_LOWER_TABLE)
        )
        collisions.append(
            np.sum(
                NEAR_DUPLICATE_SETTINGS.signature(left_hashes)
                == NEAR_DUPLICATE_SETTINGS.signature(right_hashes)
            )
        )
    assert np.mean(collisions) == pytest.approx(128 * 0.85, abs=0.8)
    assert np.std(collisions) == pytest.approx(math.sqrt(128 * 0.85 * 0.15), rel=0.15)
    false_negative_rate = sum(
        math.comb(128, k) * 0.85**k * 0.15 ** (128 - k)
        for k in range(NEAR_DUPLICATE_SETTINGS.min_collisions)
    )
    assert 1e-7 < false_negative_rate <= 1e-6


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((299, node) for node in range(200, 299))]
    edges += [(rng.randrange(60, 200), rng.randrange(60, 200)) for _ in range(90)]
    expected = {
        (node, min(component))
        for node, component in enumerate(find_connected_components(300, edges))
        if node != min(component)
    }
    assert count_rows_by(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ) == Counter(expected)
