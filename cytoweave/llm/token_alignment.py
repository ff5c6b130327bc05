"""Align the tokens of two tokenizers by the bytes they cover, as required for cross-vocabulary distillation.

The byte ranges of both tokenizers' tokens are merged into *groups*, which end at shared token boundaries. Every A token
is *linked* to every B token in its group, and corpus-wide link counts show which token ids correspond.

Both tokenizers split at most spaces, so a text's groups are the concatenation of its segments' groups. Each block of
texts therefore encodes and aligns its distinct segments only once, and is stored in dictionary-encoded form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.arrow import (
    Columns,
    KernelOutput,
    map_cogroups,
    to_single_row_list_array,
    packed,
    to_list_array,
    to_batch,
    unpack_arrays,
)
from cytoweave.llm.documents import doc_id, text_or_empty
from cytoweave.llm.text_blocks import materialize_text_blocks, texts_to_bytes
from cytoweave.llm.tokenizer_pairs import TokenizerPair
from cytoweave.llm.words import (
    distinct,
    concat_ranges,
    run_start_mask,
    map_text_batches,
)
from cytoweave.runtime import attach, materialize

# Serialized as strings, a block's groups are about four times the size of its text.
BLOCK_BYTES = 7 << 20
BYTES_PER_BATCH = 1 << 15
GROUPS_PER_BATCH = 1 << 16
SEGMENTS_PER_BATCH = 1 << 16

_LOW_32_MASK = (1 << 32) - 1
_BLOCK_SCHEMA = "content binary, pairs array<bigint>, n_docs array<int>"
_TOKEN_SCHEMA = "doc_id bigint, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class Alignment:
    """The materialized result of `align_tokenizers`."""

    blocks: DataFrame

    def tokens(self) -> DataFrame:
        """Return each document's token ids (``a_ids``, ``b_ids``) and tokens per group (``a_sizes``, ``b_sizes``)."""
        schema = StructType.fromDDL(_TOKEN_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def decode_blocks(batches):
            for content in (
                content.as_py() for batch in batches for content in batch["content"]
            ):
                yield from (
                    to_batch(output, arrow_schema)
                    for output in _build_token_lists(_AlignedBlock.of(content))
                )

        return map_text_batches(self.blocks.select("content"), decode_blocks, schema)

    def pair_counts(self) -> DataFrame:
        """Return each linked (``a_id``, ``b_id``) pair with its document frequency, ``n_docs``.

        ``is_best`` marks the most frequent pairs for each A id.
        """
        return self._counts.selectExpr(
            "int(pair >> 32) AS a_id",
            f"int(pair & {_LOW_32_MASK}) AS b_id",
            "n_docs",
            "is_best",
        )

    def documents(self) -> DataFrame:
        """Return each document's ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``, and its link frequency metrics.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``n_best`` counts the links whose
        pair has ``is_best`` set in `pair_counts`, ties included, and ``count_sum`` sums ``n_docs`` over all links.
        """
        block_pair_counts = attach(
            self.blocks.select("block", F.explode("pairs").alias("pair")),
            self._counts,
            ["pair"],
        )
        schema = ", ".join(
            [
                "doc_id bigint",
                *(f"{name} bigint" for name in _METRIC_COLUMNS),
                "groups string",
            ]
        )
        return map_cogroups(
            self.blocks.select("block", "content"),
            block_pair_counts,
            ["block"],
            _summarize_documents,
            schema,
        ).drop("block")

    @cached_property
    def _counts(self) -> DataFrame:
        """Corpus-wide document frequency per pair. Each window partition is bounded by B's vocabulary size."""
        partial_counts = self.blocks.select(
            F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "n_docs"))
        )
        counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
        max_n_docs = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
        return materialize(counts.withColumn("is_best", F.col("n_docs") == max_n_docs))


def align_tokenizers(
    docs: DataFrame, a_path: str, b_path: str, block_bytes: int = BLOCK_BYTES
) -> Alignment:
    """Align the byte-level tokenizer in the JSON file `a_path` with the SentencePiece model `b_path` over all texts.

    Each text is prefixed with a space and encoded without truncation. A text has no tokens if it is null or empty, or
    if either tokenizer fails to round-trip its exact bytes. Every row is a separate document, including duplicates and
    rows with a null id. Extra columns are ignored regardless of their names, and empty input gives empty results.
    """
    definitions = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
    kernel = partial(
        _align_blocks, definitions=docs.sparkSession.sparkContext.broadcast(definitions)
    )
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    return Alignment(materialize_text_blocks(texts, kernel, _BLOCK_SCHEMA, block_bytes))


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals and return each interval's zero-based group index.

    In order of start, an interval opens a new group if it starts at or after the end of all earlier intervals.
    """
    order = np.lexsort((ends, starts))
    groups = np.zeros(len(starts), int)
    groups[order[1:]] = np.cumsum(
        starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    )
    return groups


class _TokenLinks(NamedTuple):
    """The id pairs of all groups (packed as A id * 2 ** 32 + B id), links per pair, and pairs per segment."""

    pairs: np.ndarray
    weights: np.ndarray
    per_segment: np.ndarray


class _AlignmentGroups(NamedTuple):
    """Aligned segments as flat arrays: the token ids of both sides, tokens per group, and groups per segment."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    per_segment: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array, tokenizers: TokenizerPair) -> _AlignmentGroups:
        a, b = tokenizers.encode(segments)
        ends = np.append(np.cumsum(a.widths), np.cumsum(b.widths))
        a_groups, b_groups = np.split(
            coalesce_intervals(ends - np.append(a.widths, b.widths), ends), [len(a.ids)]
        )
        return cls(
            a.ids,
            b.ids,
            np.bincount(a_groups),
            np.bincount(b_groups),
            _sum_runs(run_start_mask(a_groups), a.counts),
        )

    def parts(self) -> Iterator[_AlignmentGroups]:
        """Yield batches of segments, or a single empty batch if there are none."""
        field_offsets = [
            np.append(0, np.cumsum(sizes))
            for sizes in (*self.sizes(), np.ones_like(self.per_segment))
        ]
        for start, end in list(
            _iter_batch_ranges(self.per_segment, GROUPS_PER_BATCH)
        ) or [(0, 0)]:
            yield _AlignmentGroups(
                *(
                    field[offsets[start] : offsets[end]]
                    for field, offsets in zip(self, field_offsets)
                )
            )

    def sizes(self) -> tuple[np.ndarray, ...]:
        """Return the number of entries per segment for each of the first four fields."""
        n_groups = self.per_segment
        return (
            _sum_runs(self.a_sizes, n_groups),
            _sum_runs(self.b_sizes, n_groups),
            n_groups,
            n_groups,
        )

    def links(self) -> _TokenLinks:
        """Return the weighted cross product of the distinct A and B ids in each group.

        Duplicate ids are counted rather than expanded, because a long run of one symbol can form a single group.
        """
        a_ids, a_counts, n_a = _distinct_in_groups(self.a_ids, self.a_sizes)
        b_ids, b_counts, n_b = _distinct_in_groups(self.b_ids, self.b_sizes)
        fanout = np.repeat(n_b, n_a)
        b_indices = concat_ranges(np.repeat(np.cumsum(n_b) - n_b, n_a), fanout)
        pairs = np.repeat(a_ids << 32, fanout) | b_ids[b_indices]
        return _TokenLinks(
            pairs,
            np.repeat(a_counts, fanout) * b_counts[b_indices],
            _sum_runs(n_a * n_b, self.per_segment),
        )

    def written_out(self) -> pa.Array:
        sides = (self.a_ids, self.a_sizes), (self.b_ids, self.b_sizes)
        joined_ids = (
            pc.binary_join(to_list_array(pa.array(ids).cast(pa.string()), sizes), ",")
            for ids, sizes in sides
        )
        return pc.binary_join(
            to_list_array(
                pc.binary_join_element_wise(*joined_ids, "|"), self.per_segment
            ),
            ";",
        )


class _AlignedBlock(NamedTuple):
    """Dictionary-encoded documents: ``sequence`` indexes the segments in ``groups``, split by document ``lengths``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    sequence: np.ndarray
    groups: _AlignmentGroups

    @classmethod
    def of(cls, content: bytes) -> _AlignedBlock:
        doc_ids, lengths, sequence, *groups = unpack_arrays(content).values()
        groups = _AlignmentGroups(
            *(field.to_numpy().astype(np.int32) for field in groups)
        )
        return cls(doc_ids, lengths.to_numpy(), sequence.to_numpy(), groups)

    def content(self) -> pa.Array:
        fields = self.groups._asdict().items()
        downcast_fields = {
            name: field.astype(np.min_scalar_type(field.max(initial=0)))
            for name, field in fields
        }
        return packed(
            doc_ids=self.doc_ids,
            lengths=self.lengths,
            sequence=self.sequence,
            **downcast_fields,
        )

    def portions(self) -> Iterator[_AlignedBlock]:
        """Yield batches of documents."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for start, end in _iter_batch_ranges(self.lengths, SEGMENTS_PER_BATCH):
            sequence = self.sequence[offsets[start] : offsets[end]]
            yield _AlignedBlock(
                self.doc_ids[start:end], self.lengths[start:end], sequence, self.groups
            )


def _align_blocks(blocks: Iterator[pa.Table], definitions: Broadcast) -> KernelOutput:
    tokenizers = None
    for texts in blocks:
        tokenizers = tokenizers or TokenizerPair(*definitions.value)
        block = _align_texts(texts, tokenizers)
        pairs, n_docs = _count_documents_per_pair(block)
        yield {
            "content": block.content(),
            "pairs": to_single_row_list_array(pairs),
            "n_docs": to_single_row_list_array(n_docs),
        }


def _align_texts(texts: pa.Table, tokenizers: TokenizerPair) -> _AlignedBlock:
    segments, lengths = tokenizers.segments(texts_to_bytes(texts["text"]))
    dict_encoded = segments.dictionary_encode()
    sequence, segments = dict_encoded.indices.to_numpy(), dict_encoded.dictionary
    batch_ranges = _iter_batch_ranges(
        pc.binary_length(segments).to_numpy(), BYTES_PER_BATCH
    )
    batches = [
        _AlignmentGroups.of(segments[start:end], tokenizers)
        for start, end in batch_ranges
    ] or [np.zeros((5, 0), int)]
    groups = _AlignmentGroups(
        *(np.concatenate(field, dtype=np.int32) for field in zip(*batches))
    )
    is_aligned = _sum_runs(groups.per_segment[sequence] == 0, lengths) == 0
    return _AlignedBlock(
        texts["doc_id"].combine_chunks(),
        lengths * is_aligned,
        sequence[np.repeat(is_aligned, lengths)],
        groups,
    )


def _count_documents_per_pair(block: _AlignedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the id pairs linked in a block's documents and the document frequency of each."""
    batch_links = [
        (links.pairs, links.per_segment)
        for links in map(_AlignmentGroups.links, block.groups.parts())
    ]
    pairs, sizes = map(np.concatenate, zip(*batch_links))
    pair_codes, pairs = pd.factorize(pairs, size_hint=GROUPS_PER_BATCH)
    starts = np.cumsum(sizes) - sizes
    n_docs = np.zeros(len(pairs), int)
    for batch in block.portions():
        doc_segment_keys = distinct(
            np.repeat(np.arange(len(batch.lengths)) << 32, batch.lengths)
            | batch.sequence
        )
        segments = doc_segment_keys & _LOW_32_MASK
        doc_pair_keys = (
            np.repeat(doc_segment_keys - segments, sizes[segments])
            | pair_codes[concat_ranges(starts[segments], sizes[segments])]
        )
        n_docs += np.bincount(
            distinct(doc_pair_keys) & _LOW_32_MASK, minlength=len(pairs)
        )
    return pairs[n_docs > 0], n_docs[n_docs > 0]


def _summarize_documents(stored: Columns, legend: Columns) -> KernelOutput:
    block = _AlignedBlock.of(stored.content[0])
    pair_index = pd.Index(legend.pair)
    metrics = np.vstack(
        [
            _compute_segment_metrics(part, pair_index, legend)
            for part in block.groups.parts()
        ]
    )
    serialized_groups = pa.concat_arrays(
        [part.written_out() for part in block.groups.parts()]
    )
    for batch in block.portions():
        yield {
            "doc_id": batch.doc_ids,
            **dict(
                zip(
                    _METRIC_COLUMNS, _sum_runs(metrics[batch.sequence], batch.lengths).T
                )
            ),
            "groups": pc.binary_join(
                to_list_array(serialized_groups.take(batch.sequence), batch.lengths),
                ";",
            ),
        }


def _compute_segment_metrics(
    groups: _AlignmentGroups, pair_index: pd.Index, legend: Columns
) -> np.ndarray:
    """Compute the `_METRIC_COLUMNS` values for each segment.

    Pairs that occur only in texts left without tokens are missing from the `legend` lookup table and count as 0.
    """
    links = groups.links()
    lookup_indices = pair_index.get_indexer(links.pairs)
    factors = np.ones(len(legend.pair), int), legend.is_best, legend.n_docs
    link_metrics = (
        _sum_runs(
            links.weights * np.append(factor, 0)[lookup_indices], links.per_segment
        )
        for factor in factors
    )
    return np.column_stack([*groups.sizes()[:3], *link_metrics])


def _build_token_lists(block: _AlignedBlock) -> KernelOutput:
    groups, sizes = block.groups, block.groups.sizes()
    by_segment = {
        name: (to_list_array(values, size), size)
        for name, values, size in zip(groups._fields, groups, sizes)
    }
    for doc_ids, lengths, sequence, _ in block.portions():
        yield {"doc_id": doc_ids} | {
            name: to_list_array(
                lists.take(sequence).flatten(), _sum_runs(size[sequence], lengths)
            )
            for name, (lists, size) in by_segment.items()
        }


def _distinct_in_groups(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, their occurrence counts, and the number of distinct ids per group."""
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | ids, return_counts=True
    )
    return keys & _LOW_32_MASK, counts, np.bincount(keys >> 32, minlength=len(sizes))


def _sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of integers (or integer rows) with the given `lengths`. Empty runs sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.int64)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[is_nonempty], dtype=np.int64
    )
    return sums


def _iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into half-open index ranges whose sizes sum to at most `limit`, excluding each range's last item."""
    return pairwise(
        [
            *np.flatnonzero(
                run_start_mask((np.cumsum(sizes) - sizes) // limit)
            ).tolist(),
            len(sizes),
        ]
    )
