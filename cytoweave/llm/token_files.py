"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map for random access.

A folder holds Arrow IPC files and a Parquet ``manifest`` that lists them in order. Each file contains a contiguous
range of documents, concatenated and packed into sequences. Each row of a file is one sequence:

* ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false for the padding in the file's last sequence;
* ``doc_ids`` and ``doc_offsets``: the documents that start in the sequence, and their start offsets.

Every task attempt writes to a unique file name and the manifest is committed last, so orphaned files from failed or
duplicate attempts are never read.
"""

from __future__ import annotations

import math
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, map_rows, to_list_array
from cytoweave.llm.documents import doc_id, text_or_empty, with_cumulative_offset
from cytoweave.llm.encoding import CachingEncoder
from cytoweave.llm.words import pieces, map_text_batches
from cytoweave.operators.ordering import with_row_number
from cytoweave.runtime import collect_bounded, materialize
from cytoweave.sources.store import HadoopFileSystem

BATCH_TOKENS = 1 << 19
ENCODED_PIECE_BYTES = 4 << 20
KEY_RANGE_BITS = 14


@dataclass(frozen=True)
class TokenLayout:
    """Sequence packing options: `end_id` is appended to every document, and `pad_id` pads a file's last sequence."""

    end_id: int
    sequence_length: int = 2048
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or min(self.end_id, self.pad_id) < 0:
            raise ValueError(
                "Sequences need a positive length, and ids can't be negative."
            )


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Path | str,
    layout: TokenLayout,
    file_text_bytes: int = 256 << 20,
    plain_special_tokens: bool = False,
    order: str = "doc_id",
) -> DataFrame:
    """Tokenize all texts into `folder`, sorted ascending by the integer column `order`, and return the manifest.

    The folder must be accessible to all executors, and the write fails if it already has a manifest. Each file holds at
    most `file_text_bytes` of text, excluding its last document; rows with the same `order` and text count as one
    document for this limit. The `tokenizer` file is read on the driver and broadcast. With `plain_special_tokens`,
    special token strings in a text are encoded as ordinary text.

    A null or empty text produces only the end id, and a long text spans multiple sequences. Null `order` values sort
    last. Tied rows are all written, in a deterministic order. Extra columns are ignored regardless of their names.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    folder, tokenizer_broadcast = HadoopFileSystem(spark, folder).qualified(
        folder
    ), spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = CachingEncoder(tokenizer_broadcast.value, plain_special_tokens)
        file_no = TaskContext.get().partitionId()
        name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.arrow"
        packer = _SequencePacker(layout, encoder.n_ids)
        chunks = pieces(chain([first_batch], batches), ENCODED_PIECE_BYTES)
        _write_file(
            folder,
            name,
            packer.pack(
                (chunk["doc_id"], *encoder.encode(chunk["text"])) for chunk in chunks
            ),
        )
        yield pa.RecordBatch.from_pylist(
            [{"file_no": file_no, "file": name, "n_tokens": packer.n_tokens}]
        )

    texts = docs.select(
        doc_id().alias("doc_id"),
        text_or_empty().alias("text"),
        _sort_key(order).alias("key"),
    )
    sorted_texts = (
        _partition_into_files(texts, file_text_bytes)
        .sortWithinPartitions("key", "doc_id")
        .select("doc_id", "text")
    )
    files = map_text_batches(
        sorted_texts, write_partition, "file_no bigint, file string, n_tokens bigint"
    )
    files = files.withColumn(
        "n_sequences", F.ceil(F.col("n_tokens") / layout.sequence_length)
    )

    def exclusive_cumsum(count_col: str) -> Column:
        return F.sum(count_col).over(Window.orderBy("file_no")) - F.col(count_col)

    manifest = files.withColumns(
        {
            "first_token": exclusive_cumsum("n_tokens"),
            "first_sequence": exclusive_cumsum("n_sequences"),
        }
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its token and sequence counts and offsets. Token counts exclude padding."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the tokens, including the end id, as little-endian unsigned 32-bit integers.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)

    def read_partition(files: Iterator[Columns]) -> Iterator[dict]:
        for entry in files:
            start = entry.first_token
            for doc_ids, ids in TokenFile(f"{folder}/{entry.file}").documents():
                sizes = np.array([len(doc_tokens) for doc_tokens in ids])
                packed_ids = pa.array(
                    [doc_tokens.astype("<u4").tobytes() for doc_tokens in ids]
                )
                yield {
                    "doc_id": doc_ids,
                    "start": start + np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "ids": packed_ids,
                }
                start += sizes.sum()

    manifest = read_manifest(spark, folder)
    files = manifest.repartitionById(
        max(1, manifest.count()), F.col("file_no").cast("int")
    )
    return map_rows(
        files,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Reader for one file of sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str) -> None:
        filesystem, path = _resolve_filesystem(location)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of one sequence."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
        """Yield document ids and their tokens in file order, roughly one record batch at a time."""
        doc_ids, pending_chunks = [], []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            tokens = (
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            offsets = batch["doc_offsets"]
            sequence_length = batch["input_ids"].type.list_size
            starts = (
                offsets.value_parent_indices().to_numpy() * sequence_length
                + offsets.flatten().to_numpy()
            )
            continuation, *new_docs = np.split(tokens, starts)
            pending_chunks.append(continuation)
            if new_docs:
                completed_docs = (
                    [np.concatenate(pending_chunks), *new_docs[:-1]]
                    if doc_ids
                    else new_docs[:-1]
                )
                doc_ids += batch["doc_ids"].flatten().to_pylist()
                if completed_docs:
                    yield doc_ids[:-1], completed_docs
                doc_ids = doc_ids[-1:]
                pending_chunks = new_docs[-1:]
        yield doc_ids, [np.concatenate(pending_chunks)]


class _SequencePacker:
    """Packs a stream of encoded documents into batches with a fixed number of sequences, except for the last batch."""

    def __init__(self, layout: TokenLayout, vocab_size: int) -> None:
        id_dtype = (
            "<u2"
            if max(vocab_size - 1, layout.end_id, layout.pad_id) < 1 << 16
            else "<u4"
        )
        self.n_tokens = 0
        self._layout = layout
        self._tokens = np.zeros(0, id_dtype)
        self._starts = np.zeros(0, int)
        self._doc_ids = pa.array([], pa.int64())

    def pack(
        self, encoded_chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack chunks of (document ids, concatenated tokens, tokens per document) into record batches."""
        batch_tokens = (
            max(1, BATCH_TOKENS // self._layout.sequence_length)
            * self._layout.sequence_length
        )
        for doc_ids, tokens, sizes in encoded_chunks:
            terminated = np.insert(
                tokens.astype(self._tokens.dtype), np.cumsum(sizes), self._layout.end_id
            )
            self._starts = np.append(
                self._starts, len(self._tokens) + np.cumsum(sizes + 1) - sizes - 1
            )
            self._tokens, self._doc_ids = np.append(
                self._tokens, terminated
            ), pa.concat_arrays([self._doc_ids, doc_ids])
            while len(self._tokens) >= batch_tokens:
                yield self._take(batch_tokens)
        if len(self._tokens):
            yield self._take(len(self._tokens))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        sequence_length = self._layout.sequence_length
        n_doc_starts = int(np.searchsorted(self._starts, n_tokens))
        padded = np.pad(
            self._tokens[:n_tokens],
            (0, -n_tokens % sequence_length),
            constant_values=self._layout.pad_id,
        )
        rows, offsets = np.divmod(self._starts[:n_doc_starts], sequence_length)
        docs_per_row = np.bincount(rows, minlength=len(padded) // sequence_length)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, sequence_length
            ),
            "doc_ids": to_list_array(self._doc_ids[:n_doc_starts], docs_per_row),
            "doc_offsets": to_list_array(offsets.astype(np.int32), docs_per_row),
        }
        self._tokens, self._starts = (
            self._tokens[n_tokens:],
            self._starts[n_doc_starts:] - n_tokens,
        )
        self._doc_ids, self.n_tokens = (
            self._doc_ids[n_doc_starts:],
            self.n_tokens + n_tokens,
        )
        return pa.record_batch(columns)


def _sort_key(order: str) -> Column:
    """Build a binary sort key that orders by the integer column `order`, nulls last, and then by text hash."""
    order_value = F.col(order).cast("long")
    parts = order_value.bitwiseXOR(-(1 << 63)), F.xxhash64(text_or_empty())
    order_hex, hash_hex = (F.lpad(F.hex(part), 16, "0") for part in parts)
    return F.unhex(
        F.concat(
            F.coalesce(F.concat(order_hex, F.lit("00")), F.lit("F" * 18)), hash_hex
        )
    )


def _partition_into_files(texts: DataFrame, file_text_bytes: int) -> DataFrame:
    """Range-partition by ``key``, one partition per file, splitting at file-size multiples of the cumulative bytes.

    Only the sizes are sorted to find the partition boundaries, and only one key per file is collected to the driver.
    """
    sizes = materialize(
        texts.groupBy("key").agg(F.sum(F.octet_length("text") + 1).alias("n_bytes"))
    )
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 1
    file_bytes = min(
        file_text_bytes,
        math.ceil(total_bytes / texts.sparkSession.sparkContext.defaultParallelism),
    )
    numbered = with_row_number(sizes, ["key"], "position")
    with_offsets = with_cumulative_offset(
        numbered,
        [],
        F.shiftright("position", KEY_RANGE_BITS),
        ["position"],
        F.col("n_bytes"),
    )
    min_keys = with_offsets.groupBy(F.expr(f"offset div {file_bytes}")).agg(
        F.min("key").alias("key")
    )
    boundaries = sorted(
        bytes(row.key) for row in collect_bounded(min_keys, "token files")
    )[1:]

    @F.arrow_udf("int")
    def assign_file_no(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return texts.withColumn("file_no", assign_file_no("key")).repartitionById(
        len(boundaries) + 1, "file_no"
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path."""
    scheme = urlparse(location).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        "s3" + location.removeprefix(scheme) if scheme in ("s3a", "s3n") else location
    )


def _write_file(folder: str, name: str, batches: Iterator[pa.RecordBatch]) -> None:
    (filesystem, path), first_batch = _resolve_filesystem(folder), next(batches)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
