"""Test token alignment over distinct segments against a reference that encodes and aligns each text in full."""

import hashlib
import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cytoweave.llm import queries
from cytoweave.llm.token_alignment import align_tokenizers, coalesce_intervals
from cytoweave.llm.token_files import tokenizer_path
from cytoweave.llm.tokenizer_pairs import TokenizerPair

TOKENIZER_PATHS = tuple(
    str(tokenizer_path(name)) for name in queries.ALIGNED_TOKENIZERS
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "trailing ",
    "  two  spaces   \n\n and\ttabs \r\n ",
    "it's <|endoftext|> and <s> </s> <unk> <0x41>",
    "the mark ▁ is lost with its unusualwordxq",
    "東京 タワー\u3000 naïve\u00a0 \U0001f600 x\u0085  y\u2003 \x00 z",
    "-" * 3001 + " " + "ab" * 2000,
    "A long text, again and again. " * 3000,
]


@cache
def tokenizers(a_path):
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def align_token_groups(text, a_path=TOKENIZER_PATHS[0]):
    if not text:
        return []
    a_tokenizer, b_tokenizer = tokenizers(a_path)
    a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_pieces = zip(b_tokenizer.id_to_piece(b_ids), b_tokenizer.is_byte(b_ids))
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in b_pieces
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    end_offsets = (
        accumulate(map(len, tokens), initial=0)
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ends, b_ends = (
        {end: count for count, end in enumerate(offsets)} for offsets in end_offsets
    )
    a_ids = a_encoding.ids
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in pairwise(boundaries)
    ]


def brute_force_alignment(rows, a_path=TOKENIZER_PATHS[0]):
    groups_per_doc = [align_token_groups(text, a_path) for _, text in rows]
    links_per_doc = [
        Counter(
            (a_id, b_id) for a_ids, b_ids in groups for a_id in a_ids for b_id in b_ids
        )
        for groups in groups_per_doc
    ]
    pair_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    doc_rows = [
        (
            doc_id,
            sum(len(a_ids) for a_ids, _ in groups),
            sum(len(b_ids) for _, b_ids in groups),
            len(groups),
            links.total(),
            sum(
                n_links
                for pair, n_links in links.items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(n_links * pair_counts[pair] for pair, n_links in links.items()),
            ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc)
    ]
    return doc_rows, sorted(
        (*pair, count, count == max_counts[pair[0]])
        for pair, count in pair_counts.items()
    )


def make_documents_df(spark, rows):
    conflicting_columns = (
        f"1 AS {name}" for name in ("block", "groups", "content", "n_a")
    )
    return (
        spark.createDataFrame(rows, "doc_id bigint, text string")
        .selectExpr("*", *conflicting_columns)
        .coalesce(3)
    )


def test_coalesce_intervals_groups_overlapping_intervals():
    starts, ends = np.array([[0, 2, 5, 6, 0, 3, 5], [2, 5, 6, 8, 3, 5, 8]])
    assert list(coalesce_intervals(starts, ends)) == [0, 0, 1, 1, 0, 0, 1]


def test_edge_cases_match_brute_force_across_blocks_without_broadcasts(
    spark, without_broadcasts
):
    rng = np.random.default_rng(0)
    fragments = [
        *"   \n\t\rab's1.,é東\u00a0\u2028\u180e\u200b\x1c\x7f",
        "the",
        "ing",
        "'ll",
    ]
    random_texts = [
        "".join(fragments[i] for i in rng.integers(len(fragments), size=size % 40))
        for size in range(600)
    ]
    rows = (
        list(enumerate(EDGE_CASE_TEXTS + random_texts))
        + [(None, "no id")]
        + [(2**62 + 1, "twice over")] * 2
    )
    alignment = align_tokenizers(
        make_documents_df(spark, rows), *TOKENIZER_PATHS, block_bytes=2000
    )
    expected_docs, expected_pairs = brute_force_alignment(rows)
    assert Counter(map(tuple, alignment.documents().collect())) == Counter(
        expected_docs
    )
    assert sorted(alignment.pair_counts().collect()) == expected_pairs

    text_by_id = dict(rows)
    token_rows = alignment.tokens().collect()
    assert len(token_rows) == len(rows)
    for row in token_rows:
        groups = align_token_groups(text_by_id[row.doc_id])
        assert [row.a_ids, row.b_ids] == [
            [token for group in groups for token in group[side]] for side in (0, 1)
        ]
        assert list(zip(row.a_sizes, row.b_sizes)) == [
            (len(a_ids), len(b_ids)) for a_ids, b_ids in groups
        ]


def test_encodes_full_texts_when_tokenizer_can_merge_across_spaces(spark, tmp_path):
    config = json.loads(Path(TOKENIZER_PATHS[0]).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (path := tmp_path / "unsplit.json").write_text(json.dumps(config))
    assert not TokenizerPair(
        path.read_text(), Path(TOKENIZER_PATHS[1]).read_bytes()
    ).splits_at_spaces
    rows = list(enumerate(EDGE_CASE_TEXTS))
    result_df = align_tokenizers(
        make_documents_df(spark, rows), path, TOKENIZER_PATHS[1]
    ).documents()
    assert sorted(result_df.collect()) == brute_force_alignment(rows, str(path))[0]


def test_counts_links_in_large_group_without_materializing_them(spark):
    text = "er" * 200_000
    n_links = sum(len(a_ids) * len(b_ids) for a_ids, b_ids in align_token_groups(text))
    row = (
        align_tokenizers(make_documents_df(spark, [(1, text)]), *TOKENIZER_PATHS)
        .documents()
        .first()
    )
    assert row.n_links == row.n_best == row.count_sum == n_links > 10**9


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "▁")]])
def test_handles_input_without_tokens(spark, rows):
    alignment = align_tokenizers(make_documents_df(spark, rows), *TOKENIZER_PATHS)
    assert sorted(alignment.documents().collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
    assert alignment.pair_counts().isEmpty()


def test_alignment_report_matches_brute_force(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    doc_rows, _ = brute_force_alignment(list(zip(docs["doc_id"], docs["text"])))
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in doc_rows
    ]
    assert sorted(queries.tokenizer_alignment(spark, tiny_dir).collect()) == sorted(
        expected
    )
