"""Vectorized tokenization and word hashing of text batches on executors, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.arrow import to_batch
from cytoweave.llm.documents import NON_ALPHANUMERIC, WHITE_SPACE

BATCH_BYTES = 8 << 20
PIECE_BYTES = 1 << 19
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE_BYTE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_byte_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


WHITESPACE_TABLE = _build_byte_table(WHITE_SPACE, lower=False)
WHITESPACE_LOWER_TABLE = _build_byte_table(WHITE_SPACE, lower=True)
NORMALIZED_TABLE = _build_byte_table(NON_ALPHANUMERIC, lower=True)


class Words(NamedTuple):
    """A tokenized batch of texts.

    Word i is ``data[starts[i]:ends[i]]``. Text j starts at byte offset ``origins[j]`` and word index ``bounds[j]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        return [values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.tobytes().replace(b" ", b"")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids. Only byte-identical words share an id."""
        return (
            self.spelled().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            n_tail_blocks = (lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, n_tail_blocks)
            offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
            tail_blocks = (
                uint64_view[self.starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            hashes[long_word_idx] += np.add.reduceat(
                mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
                np.cumsum(n_tail_blocks) - n_tail_blocks,
            )
        return mix64(hashes)


def split_words(texts: pa.Array | pa.ChunkedArray, byte_table: bytes) -> Words:
    """Tokenize texts on the bytes that `byte_table` maps to spaces. `texts` must not contain nulls."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(byte_table), np.uint8
    )
    is_word_byte = data != _SPACE_BYTE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return Words(
        data,
        starts,
        boundaries[1::2] + 1,
        text_offsets,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) passes by combining possibly overlapping subwindows."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def gram_hashes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every n-gram of `n_words` consecutive words."""
    return sliding_reduce(
        word_hashes, n_words, lambda left, right: mix64(left * _GAMMA + right)
    )


def gram_numbers(word_numbers: np.ndarray, n_words: int) -> np.ndarray:
    """Assign a collision-free id to every n-gram of `n_words` consecutive words."""

    def encode_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = (
            pd.factorize(ids)[0] if ids.max(initial=0) >> 31 else ids
            for ids in (left, right)
        )
        return left * (right.max(initial=0) + 1) + right

    return sliding_reduce(word_numbers, n_words, encode_pair)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on short arrays."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def pieces(
    batches: Iterable[pa.RecordBatch], n_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with at most `n_bytes` of ``text``, excluding each chunk's last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy() + 1
        chunk_starts = np.flatnonzero(
            run_start_mask((np.cumsum(lengths) - lengths) // n_bytes)
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([*chunk_starts.tolist(), len(batch)])
        )


def map_text_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` over text rows with a limit on the batch size in bytes.

    With Spark's default batch size, each task would hold several times 64 MB. The session's limit is therefore set to
    `BATCH_BYTES` unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, str(BATCH_BYTES)))
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, Any]],
    added_schema: str,
) -> DataFrame:
    """Replace ``text`` with the columns that `kernel` computes for each chunk from `pieces`, without a shuffle."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(passthrough_fields + StructType.fromDDL(added_schema).fields)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches):
        for chunk in pieces(batches):
            yield to_batch(
                dict(zip(chunk.column_names, chunk.columns)) | kernel(chunk),
                arrow_schema,
            )

    return map_text_batches(df, apply_kernel, schema)
