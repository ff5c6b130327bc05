import hashlib
from collections import Counter, defaultdict

import pytest

from cytoweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    count_rows_by,
)

# A published pair of different texts with the same MD5 hash.
MD5_COLLISION_TEXTS = (
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
)
ROWS = [
    (30, "Same", "a"),
    (31, "same ", "a"),
    *((n, make_random_text(9, n % 7), "a") for n in range(20)),
    *make_edge_case_rows(),
]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force(spark, keep, choose):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: choose((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    docs = documents(spark, ROWS)

    result = find_exact_duplicates(docs, keep=keep)
    expected = Counter(
        (doc_id, keep_ids[text], len(ids))
        for text, ids in groups.items()
        for doc_id in ids
    )
    assert count_rows_by(result, "doc_id", "keep_id", "group_size") == expected
    assert count_rows_by(result.filter("kept"), "doc_id") == Counter(
        (doc_id,) for doc_id in keep_ids.values()
    )

    deduped_df = drop_exact_duplicates(docs, keep)
    assert deduped_df.columns == docs.columns
    assert Counter(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == Counter(keep_ids.items())


def test_md5_collisions_are_not_treated_as_duplicates(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    result = find_exact_duplicates(
        documents(
            spark, list(enumerate([*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1]]))
        )
    )
    assert set(count_rows_by(result)) == {
        (0, 0, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
    }


def test_handles_skewed_duplicate_group(spark, without_broadcasts):
    rows = [(i, "hot" if i % 3 == 0 else str(i)) for i in range(9000)]
    assert count_rows_by(
        find_exact_duplicates(documents(spark, rows)), "group_size", "kept"
    ) == {
        (1, True): 6000,
        (3000, True): 1,
        (3000, False): 2999,
    }


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
