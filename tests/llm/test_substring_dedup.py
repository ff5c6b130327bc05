import random
from collections import Counter

import numpy as np
import pytest

from cytoweave.llm import substring_dedup
from cytoweave.llm.substring_dedup import remove_repeated_spans
from cytoweave.llm.suffix_trees import Subtrees, split_levels
from tests.llm.corpora import (
    COLLIDING_WORDS,
    documents,
    replace_random_words,
    id_order,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    positions_to_spans,
    count_rows_by,
    sliding_windows,
)
from tests.llm.test_exact_dedup import MD5_COLLISION_TEXTS


def brute_force_substring_dedup(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: id_order(row[0])):
        words, removed_positions = spaced_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, window)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), positions_to_spans(removed_positions), len(
            removed_positions
        ), remaining_words


def assert_equals_brute_force(spark, rows, window):
    actual = count_rows_by(
        remove_repeated_spans(documents(spark, rows), window=window)
    ).elements()
    actual = Counter((*row[:-1], tuple(spaced_words(row[-1]))) for row in actual)
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_repeated_passages_and_edge_cases_match_brute_force(spark):
    passage = make_random_text(70, 1)
    long_text_suffix = " ".join(make_random_text(120_000, 903).split()[-60:])
    words = passage.split()
    texts = [
        f"{make_random_text(30, 2)} {passage}",
        " ".join(words[:50]),
        " ".join(words[:49]),
        passage.upper(),
        long_text_suffix,
    ]
    texts += [
        f"{make_random_text(60, 3)} {make_random_text(60, 3)}",
        make_random_text(400, 4),
        replace_random_words(make_random_text(400, 4), 3, 0),
        "\n".join(words),
        passage,
    ]
    texts += [
        f"{colliding_text} {make_random_text(60, 5)}"
        for colliding_text in MD5_COLLISION_TEXTS
    ]
    texts += [
        f"{make_random_text(49, 6)} {colliding_word}"
        for colliding_word in COLLIDING_WORDS
    ]
    assert_equals_brute_force(
        spark, list(enumerate(texts + texts[:2])) + make_edge_case_rows(), 50
    )


@pytest.mark.parametrize("window", [1, 11])
def test_small_suffix_groups_with_frequent_passage_match_brute_force(
    spark, monkeypatch, without_broadcasts, window
):
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", 100)
    rng = random.Random(0)
    texts = [
        f"{make_random_text(rng.randrange(60), seed, 2)} {make_random_text(14, 0) * (seed % 3 == 0)} own{seed}"
        for seed in range(300)
    ]
    assert_equals_brute_force(
        spark, list(zip(rng.sample(range(1000), 300), texts)), window
    )


def test_preserves_text_around_removed_span(spark):
    deduplicated_df = remove_repeated_spans(
        documents(spark, [(1, "a b c"), (2, " é\n\na  b c\ty\n")]), "source", window=3
    )
    assert set(count_rows_by(deduplicated_df, "doc_id", "source", "text")) == {
        (1, None, "a b c"),
        (2, None, " é\n\ny\n"),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, make_random_text(60, 1)), (2, make_random_text(60, 2))]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert_equals_brute_force(spark, rows, 50)


def test_subtrees_branch_where_paths_diverge_and_frequent_prefixes_are_extended():
    paths = np.array([[1, 5, 9], [2, 6, 7], [1, 5, 9], [1, 4, 3], [1, 5, 8]], np.uint64)
    trees = Subtrees.build(paths, [1, 3, 9])
    assert paths[trees.leaves].tolist() == sorted(paths.tolist())
    assert trees.branches.tolist() == [0, 1, 3, 9, 0]
    assert trees.least_below(np.array([50, 40, 30, 20, 10]), 9).tolist() == [
        30,
        40,
        30,
        20,
        10,
    ]
    assert split_levels(paths, np.array([1, 5, 9], np.uint64)).tolist() == [
        3,
        0,
        3,
        1,
        2,
    ]
