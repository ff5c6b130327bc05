from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cytoweave.llm import token_files
from cytoweave.llm.encoding import CachingEncoder
from cytoweave.llm.queries import TOKENIZER
from cytoweave.llm.token_files import (
    TokenFile,
    TokenLayout,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from tests.llm.corpora import documents, id_order, make_edge_case_rows, make_random_text

SPACE_AWARE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"aJIsz09 .,'!<|>=_\t\n\x0b\x1c\x00\x85\xa0éΣİ東🙂\u0301\u030c\u0338\u212a",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


@cache
def encoders(name):
    return CachingEncoder(tokenizer_path(name).read_text()), Tokenizer.from_file(
        str(tokenizer_path(name))
    )


@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=14).map("".join) | st.text(max_size=20),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoder, reference_tokenizer = encoders(TOKENIZER)
    token_ids, lengths = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_per_word_encoding_requires_whitespace_insensitive_tokenizer():
    assert (
        encoders(TOKENIZER)[0].works_by_word
        and not encoders(SPACE_AWARE_TOKENIZER)[0].works_by_word
    )


@pytest.mark.parametrize(
    "name, layout",
    [(TOKENIZER, TokenLayout(2)), (SPACE_AWARE_TOKENIZER, TokenLayout(70_000, 7, 1))],
)
def test_token_files_round_trip_documents_in_id_order(
    spark, tmp_path, monkeypatch, name, layout
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 64)
    rows = [
        (i * 7 % 100, f"# {make_random_text(i, i)} #") for i in range(100)
    ] + make_edge_case_rows()
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_path(name), layout
    )
    (tmp_path / "tokens-000000-of-a-lost-attempt.arrow").write_bytes(b"cut off")
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    reference_tokenizer = encoders(name)[1]
    expected = [
        (
            row[0],
            (
                *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
                layout.end_id,
            ),
        )
        for row in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )


def test_files_are_split_by_byte_size_when_long_texts_are_adjacent(spark, tmp_path):
    rows = [(doc_id, "word " * (2000 if doc_id < 20 else 2)) for doc_id in range(1000)]
    docs = documents(spark, rows).selectExpr("*", "500 - doc_id AS falling")
    write_args = str(tmp_path), tokenizer_path(TOKENIZER), TokenLayout(2)
    manifest = write_token_files(
        docs, *write_args, file_text_bytes=20_000, order="falling"
    ).toPandas()
    assert (
        len(manifest) == 11 and manifest["n_tokens"].max() <= (20_000 + 10_000) * 3 / 11
    )
    stored_docs = read_token_files(spark, str(tmp_path)).toPandas().sort_values("start")
    assert list(stored_docs["doc_id"]) == list(reversed(range(1000)))


def test_sequences_support_zero_copy_random_access(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 64)
    text = make_random_text(100, 0)
    layout = TokenLayout(end_id=2, sequence_length=17, pad_id=9)
    docs = documents(spark, [(1, text)])
    manifest_entry = write_token_files(
        docs, tmp_path.as_uri(), tokenizer_path(TOKENIZER), layout
    ).first()
    tokens = [*encoders(TOKENIZER)[1].encode(text, add_special_tokens=False).ids, 2]
    sequences = TokenFile(str(tmp_path / manifest_entry.file))
    allocated_before = pa.total_allocated_bytes()

    (middle, middle_mask), (last, last_mask), last_length = (
        sequences[5],
        sequences[-1],
        len(tokens) % 17,
    )
    assert pa.total_allocated_bytes() <= allocated_before and not middle.flags.owndata
    assert (len(sequences), manifest_entry.n_tokens) == (
        manifest_entry.n_sequences,
        len(tokens),
    )
    assert middle.tolist() == tokens[85:102] and middle_mask.to_pylist() == [True] * 17
    assert last.tolist() == tokens[-last_length:] + [9] * (17 - last_length)
    assert last_mask.to_pylist() == [True] * last_length + [False] * (17 - last_length)


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        tokenizer_path(TOKENIZER),
        TokenLayout(2),
    )
    assert (
        write_token_files(*write_args).isEmpty()
        and read_token_files(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(AnalysisException):
        write_token_files(*write_args)
