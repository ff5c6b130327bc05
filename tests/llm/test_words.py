import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytoweave.llm import documents as columns
from cytoweave.llm.words import (
    NORMALIZED_TABLE,
    WHITESPACE_TABLE,
    gram_hashes,
    pieces,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    spaced_words,
    sliding_windows,
)

TEXTS = st.lists(st.text("aAb \t\n.\x00é東", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_without_hash_collisions(texts):
    for table, reference_split in (
        (WHITESPACE_TABLE, spaced_words),
        (NORMALIZED_TABLE, plain_words),
    ):
        words = split_words(pa.array(texts, pa.string()), table)
        decoded_words = [
            words.data[start:end].tobytes().decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert [
            list(doc_words)
            for doc_words in words.per_text(np.array(decoded_words, object))
        ] == list(map(reference_split, texts))
        hashes = words.hashes().tolist()
        assert (
            len(set(decoded_words))
            == len(set(hashes))
            == len(set(zip(decoded_words, hashes)))
        )


@given(
    st.lists(st.sampled_from(["a", "b", "longer-than-eight"]), max_size=60),
    st.integers(1, 12),
)
@settings(deadline=None)
def test_ngram_hashes_match_only_for_equal_ngrams(words, ngram_size):
    hashes = gram_hashes(
        split_words(pa.array([" ".join(words)]), WHITESPACE_TABLE).hashes(), ngram_size
    ).tolist()
    ngrams = sliding_windows(words, ngram_size)
    assert len(hashes) == len(ngrams)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_batch_chunking_preserves_all_rows_in_order():
    batch = pa.record_batch({"text": ["abc", "", "x" * 50, "de", "f"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in pieces([batch, batch[:0]], n_bytes=10)
    ]
    assert chunks == [["abc", "", "x" * 50], ["de", "f"]]


def test_column_expressions_match_reference_word_splitting(spark):
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            "".join(f"{chr(code_point)}Q" for code_point in range(200)),
        )
    ]
    word_columns = columns.whitespace_words(F.col("text")), columns.normalized_words(
        F.col("text")
    )
    for text, whitespace_words, normalized_words in (
        documents(spark, list(enumerate(texts))).select("text", *word_columns).collect()
    ):
        assert (whitespace_words, normalized_words) == (
            spaced_words(text),
            plain_words(text),
        )
