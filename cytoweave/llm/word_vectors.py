"""Word vectors built by random indexing, and document features pooled from them.

Each word has a sparse random *index vector* derived from its hash. A word's *context vector* is the sum of its
neighbours' index vectors over the whole corpus. Words are hashed into a fixed number of rows, so the table size does
not depend on the corpus. A second vector encodes the word's shape and also covers out-of-vocabulary words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytoweave.arrow import Columns, stream_groups
from cytoweave.llm.documents import text_or_empty
from cytoweave.llm.words import (
    WHITESPACE_TABLE,
    Words,
    mix64,
    pieces,
    split_words,
    map_text_batches,
)

N_ROWS = 1 << 15
N_DIMS = 32
N_STRIPES = 256
N_FEATURES = 2 * (2 * N_DIMS + 2) + 1
_LONGEST_SHAPE = 12
_WORDS_PER_STEP = 4096
# Character classes used for word shapes. All other bytes, including those of non-ASCII letters, are class 0.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    ":;'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(code) in chars
            ),
            0,
        )
        for code in range(256)
    ]
)


def learn_context_vectors(docs: DataFrame) -> np.ndarray:
    """Learn the `N_ROWS` by `N_DIMS` table of L2-normalized context vectors from every word in the corpus.

    The partial sums are integer-valued, so the result does not depend on how the documents are partitioned.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(N_ROWS * N_DIMS)
        for chunk in pieces(batches):
            _accumulate_contexts(sums, split_words(chunk["text"], WHITESPACE_TABLE))
        stripes = sums.reshape(N_STRIPES, -1)
        nonzero_idx = np.flatnonzero(stripes.any(axis=1))
        yield pa.record_batch(
            {
                "stripe": nonzero_idx,
                "sums": pa.array(
                    [row.tobytes() for row in stripes[nonzero_idx]], pa.binary()
                ),
            }
        )

    def merge_partial_sums(parts: Iterator[Columns]) -> Iterator[dict]:
        yield {
            "vectors": pa.array(
                [
                    _normalize_rows(
                        sum(part.sums for part in parts).reshape(-1, N_DIMS)
                    ).tobytes()
                ]
            )
        }

    partial_sums_df = map_text_batches(
        docs.select(text_or_empty().alias("text")),
        compute_partial_sums,
        "stripe bigint, sums binary",
    )
    stripes = np.zeros((N_STRIPES, N_ROWS * N_DIMS // N_STRIPES), np.float32)
    for row in stream_groups(
        partial_sums_df, ["stripe"], merge_partial_sums, "vectors binary"
    ).collect():
        stripes[row.stripe] = np.frombuffer(row.vectors, np.float32)
    return stripes.reshape(N_ROWS, N_DIMS)


def pool_documents(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into `N_FEATURES` features. Texts with no words get all zeros."""
    words = split_words(texts, WHITESPACE_TABLE)
    row_idx = _hash_to_row_index(words.hashes())
    shape_ids = _word_shape_ids(words)
    shape_vectors = _build_shape_vectors()
    pooled = np.zeros((len(texts), N_FEATURES), np.float32)
    for features, doc_row_idx, doc_shape_ids in zip(
        pooled, words.per_text(row_idx), words.per_text(shape_ids)
    ):
        if n_words := len(doc_row_idx):
            parts = (
                *_pool_vectors(context_vectors, doc_row_idx),
                *_pool_vectors(shape_vectors, doc_shape_ids),
                [n_words**-0.5],
            )
            features[:] = np.concatenate(parts)
    return pooled


def _hash_to_row_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).view(np.int64) & (N_ROWS - 1)


def _hash_to_index_dims(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two distinct dimensions in which each hash's index vector is +1 and -1, respectively."""
    low_bits = hashes.view(np.int64) & 0xFFFFFFFF
    positive_dims = low_bits & (N_DIMS - 1)
    return positive_dims, (positive_dims + 1 + (low_bits * (N_DIMS - 1) >> 32)) & (
        N_DIMS - 1
    )


def _accumulate_contexts(sums: np.ndarray, words: Words) -> None:
    """Add each word's index vector to the rows of the previous and next word in the same text."""
    hashes = words.hashes()
    row_offsets = _hash_to_row_index(hashes) * N_DIMS
    has_previous = np.ones(len(hashes) + 1)
    has_previous[words.bounds] = 0
    for dims, weights in zip(
        _hash_to_index_dims(hashes), (has_previous[1:-1], -has_previous[1:-1])
    ):
        np.add.at(sums, row_offsets[:-1] + dims[1:], weights)
        np.add.at(sums, row_offsets[1:] + dims[:-1], weights)


def _word_shape_ids(words: Words) -> np.ndarray:
    """Encode each word's first character class, last character class and length as a shape id."""
    class_pairs = (
        _BYTE_TO_CLASS[words.data[words.starts]] * _N_CHARACTER_CLASSES
        + _BYTE_TO_CLASS[words.data[words.ends - 1]]
    )
    return (
        class_pairs * _LONGEST_SHAPE
        + np.minimum(words.ends - words.starts, _LONGEST_SHAPE)
        - 1
    )


def _build_shape_vectors() -> np.ndarray:
    """Build each shape's vector as the normalized sum of the index vectors of its three features."""
    feature_ids = (
        np.indices(
            (_N_CHARACTER_CLASSES, _N_CHARACTER_CLASSES, _LONGEST_SHAPE)
        ).reshape(3, -1)
        * 3
        + np.arange(1, 4)[:, None]
    )
    positive_dims, negative_dims = _hash_to_index_dims(
        mix64(feature_ids.astype(np.uint64))
    )
    basis = np.eye(N_DIMS)
    return _normalize_rows((basis[positive_dims] - basis[negative_dims]).sum(axis=0))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _pool_vectors(
    embeddings: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Compute summary statistics of a text's word vectors.

    Returns the per-dimension mean and standard deviation, followed by the total variance and the mean squared distance
    between consecutive vectors.
    """
    total = np.zeros(N_DIMS)
    sum_squares = np.zeros(N_DIMS)
    sum_sq_diffs = 0.0
    for start in range(0, len(indices), _WORDS_PER_STEP):
        chunk_with_overlap = embeddings.take(
            indices[start : start + _WORDS_PER_STEP + 1], axis=0
        )
        vectors = chunk_with_overlap[:_WORDS_PER_STEP]
        diffs = chunk_with_overlap[1:] - chunk_with_overlap[:-1]
        ones = np.ones(len(vectors), np.float32)
        total += ones @ vectors
        sum_squares += ones @ (vectors * vectors)
        sum_sq_diffs += float(np.vdot(diffs, diffs))
    mean = total / len(indices)
    variance = np.maximum(sum_squares / len(indices) - mean**2, 0)
    return (
        mean,
        np.sqrt(variance),
        [variance.sum(), sum_sq_diffs / max(len(indices) - 1, 1)],
    )
