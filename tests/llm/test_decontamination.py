import random
from collections import Counter, defaultdict

import pytest

from cytoweave.llm.decontamination import compute_contamination, drop_contaminated
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    plain_words,
    make_random_text,
    positions_to_spans,
    count_rows_by,
    sliding_windows,
)


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for ngram in sliding_windows(words, min(window, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text, *_ in rows:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), positions_to_spans(
            hit_positions
        ), tuple(sorted(matched_ids - {None}))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS words", "2 AS start"
    )


def test_injected_passages_and_edge_cases_match_brute_force(spark):
    item = make_random_text(30, 1)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (2, " ".join(words[15:])),
        (3, "la " * 12),
        (None, make_random_text(80, 902)),
    ]
    items += [
        (4, None),
        (5, "?"),
        (6, " ".join(make_random_text(120_000, 903).split()[-10:])),
    ]
    texts = [
        item.upper(),
        f"{make_random_text(9, 2)}, {'; '.join(words[5:15])}!",
        " ".join(words[:9]),
        "la " * 40,
        "la " * 9,
    ]
    rows = list(enumerate([*texts, f"{item} gap {item}"])) + make_edge_case_rows()
    expected = list(brute_force_contamination(rows, items, 10))
    docs = documents(spark, rows)
    assert count_rows_by(
        compute_contamination(docs, make_benchmark_df(spark, items))
    ) == Counter(expected)

    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert count_rows_by(clean_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, n_hit, *_ in expected if not n_hit
    )


@pytest.mark.parametrize("window, shortest", [(10, 10), (10, 1), (3, 2)])
def test_winnowing_finds_all_matches_with_tied_hashes(
    spark, without_broadcasts, window, shortest
):
    rng = random.Random(window)
    items = [
        (length, make_random_text(length, length, 2 if length > 6 else 12))
        for length in range(shortest, 26)
    ]
    rows = [
        (i, make_random_text(rng.randrange(150), 100 + i, rng.choice([1, 2, 2, 12])))
        for i in range(80)
    ]
    expected = Counter(brute_force_contamination(rows, items, window))
    assert sum(0 < n_hit < n_words for _, n_words, n_hit, *_ in expected) > 10
    assert (
        count_rows_by(
            compute_contamination(
                documents(spark, rows), make_benchmark_df(spark, items), window
            )
        )
        == expected
    )


def test_empty_tables(spark):
    assert compute_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert set(
        count_rows_by(
            compute_contamination(
                documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
            )
        )
    ) == {(1, 2, 0, (), ())}
