"""Remove long passages that already occur in earlier documents, using prefix-partitioned suffix trees.

1. Identical texts are deduplicated to their first document. Among the rest, a suffix can share a deep tree node with
   another text only if its anchor also occurs in another text. All other suffixes are shallow leaves and are pruned.
2. The remaining suffixes are partitioned by variable-length prefix: a hot prefix, shared by too many suffixes, is
   replaced by its extensions. The prefixes are hashed into groups that fit in a task's memory.
3. Each group builds its subtrees. A node at window depth holds all occurrences of a repeat, and those outside its first
   document are marked. A window too frequent for one group is salted across all groups, whose earliest occurrences
   are then compared.
4. Each document's marked windows are merged into maximal repeated spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.llm.documents import (
    passthrough_struct,
    covered_spans,
    select_keyed_texts,
    row_key,
    text_or_empty,
    join_texts,
    count_words_in_spans,
)
from cytoweave.llm.suffix_trees import (
    Subtrees,
    path_depths,
    split_levels,
    suffix_paths,
    window_anchors,
)
from cytoweave.llm.words import (
    WHITESPACE_TABLE,
    distinct,
    map_texts,
    mix64,
    pieces,
    run_start_mask,
    split_words,
    map_text_batches,
)
from cytoweave.runtime import attach, join_skewed, materialize, task_count

GROUP_SUFFIXES = 300_000
PREFIXES_PER_GROUP = 4
SAMPLES_PER_HOT_PREFIX = 32
MAX_BROADCAST_PREFIXES = 4_000_000
_PACKED_PIECE_BYTES = 2 << 20
_MAX_RANK = np.iinfo(np.int64).max


def remove_repeated_spans(
    docs: DataFrame, *carried: Column | str, window: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, `carried`, ``n_words``, removed ``spans``, ``n_removed`` and remaining ``text``.

    Words are split on ASCII whitespace. A word is removed if it lies in a run of `window` consecutive words that also
    occurs in an input document with a smaller id. A span covers the words from ``first`` to ``end`` (exclusive) and
    their trailing whitespace; the rest of the text is unchanged. Windows are compared by SHA-256.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are searched in full.
    Repeats within a document, or between rows with the same id, are kept. Null ids sort last. Empty input gives an
    empty result. Extra columns are ignored, and output columns replace `carried` columns of the same name.
    """
    passthrough = passthrough_struct(
        docs, carried, ["n_words", "spans", "n_removed", "text"]
    )
    rows = docs.select(row_key(), passthrough, text_or_empty().alias("text"))
    rows = attach(rows, find_repeated_spans(docs, window), ["row_key"], "left")
    rows = rows.select("row", F.coalesce("spans", F.array()).alias("spans"), "text")
    cleaned = map_texts(rows, _remove_spans, "n_words bigint, text string")
    return cleaned.select(
        "row.*",
        "n_words",
        "spans",
        count_words_in_spans("spans").alias("n_removed"),
        "text",
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the ``spans`` that `remove_repeated_spans` removes, for each ``row_key`` that has any."""
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    texts = select_keyed_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = map_texts(
        texts,
        lambda piece: _distinct_anchors(piece, window),
        "n_words bigint, anchors array<bigint>",
    )
    rows = rows.filter(F.col("n_words") >= window).withColumn(
        "rank", F.coalesce("row_key.doc_id", F.lit(_MAX_RANK))
    )
    rows = materialize(rows.withColumn("text_no", F.monotonically_increasing_id()))
    digest_groups = rows.groupBy("digest").agg(
        F.expr("min(struct(rank, text_no)) AS first"), F.count("*").alias("n_rows")
    )
    rows = attach(
        rows, digest_groups.filter("n_rows > 1").drop("n_rows"), ["digest"], "left"
    )
    rows = rows.withColumn("first", F.coalesce("first", F.struct("rank", "text_no")))

    candidates = _find_candidate_texts(
        rows.filter("text_no = first.text_no"), docs, window
    )
    starts = (
        _find_duplicate_windows(candidates, window)
        .groupBy("text_no")
        .agg(F.expr("sort_array(collect_list(start)) starts"))
    )
    partial_duplicates = starts.select(
        "text_no", covered_spans("starts", window).alias("spans")
    )
    partial_duplicates = (
        rows.filter("rank = first.rank")
        .select("row_key", "first.text_no")
        .distinct()
        .join(partial_duplicates, "text_no")
    )
    exact_duplicates = (
        rows.filter("rank > first.rank").select("row_key", "n_words").distinct()
    )
    full_span_expr = "array(named_struct('first', 0, 'end', int(n_words))) AS spans"
    return partial_duplicates.select("row_key", "spans").union(
        exact_duplicates.selectExpr("row_key", full_span_expr)
    )


def _compute_text_anchors(
    piece: pa.RecordBatch, window: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's word count and the anchor of each of its windows."""
    words = split_words(piece["text"], WHITESPACE_TABLE)
    anchors = window_anchors(words.hashes(), window)
    n_windows = np.maximum(words.counts - window + 1, 0)
    return words.counts, [
        anchors[start : start + n]
        for start, n in zip(words.bounds.tolist(), n_windows.tolist())
    ]


def _distinct_anchors(piece: pa.RecordBatch, window: int) -> dict:
    n_words, anchors = _compute_text_anchors(piece, window)
    return {
        "n_words": n_words,
        "anchors": [
            distinct(text_anchors[run_start_mask(text_anchors)])
            for text_anchors in anchors
        ],
    }


def _find_candidate_texts(
    unique_texts: DataFrame, docs: DataFrame, window: int
) -> DataFrame:
    """Return the texts that share an anchor with another text, and the ``starts`` of the windows with such anchors."""
    postings = unique_texts.select("text_no", F.explode("anchors").alias("anchor"))
    shared_anchors = (
        postings.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = (
        join_skewed(postings, shared_anchors, ["anchor"])
        .groupBy("text_no")
        .agg(F.collect_list("anchor").alias("shared"))
    )

    def find_window_starts(piece: pa.RecordBatch) -> dict:
        pairs = zip(
            _compute_text_anchors(piece, window)[1],
            piece["shared"].to_numpy(zero_copy_only=False),
        )
        return {
            "starts": [
                np.flatnonzero(np.isin(text_anchors, shared))
                for text_anchors, shared in pairs
            ]
        }

    texts = join_texts(
        candidates.join(unique_texts.select("text_no", "row_key", "rank"), "text_no"),
        docs,
    )
    return materialize(
        map_texts(texts, find_window_starts, "text string, starts array<int>").drop(
            "row_key", "shared"
        )
    )


def _iter_candidate_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, sample_every: int = 1
) -> Iterator[np.ndarray]:
    """Yield candidate suffixes in batches of `_suffix_dtype` records, sampling about one in `sample_every`."""
    for piece in pieces(batches, _PACKED_PIECE_BYTES):
        words = split_words(piece["text"], WHITESPACE_TABLE)
        starts = piece["starts"].flatten().to_numpy()
        row_idx = np.repeat(
            np.arange(len(piece)), piece["starts"].value_lengths().to_numpy()
        )
        suffixes = np.empty(len(starts), _suffix_dtype(window))
        suffixes["text_no"], suffixes["rank"] = (
            piece[name].to_numpy()[row_idx] for name in ("text_no", "rank")
        )
        suffixes["start"] = starts
        is_sampled = _suffix_sampling_keys(suffixes) % sample_every == 0
        suffixes["path"][is_sampled] = suffix_paths(
            words, (words.bounds[row_idx] + starts)[is_sampled], window
        )
        yield suffixes[is_sampled]


def _suffix_dtype(window: int) -> np.dtype:
    path_field = ("path", np.uint64, (len(path_depths(window)),))
    return np.dtype(
        [path_field, ("text_no", np.int64), ("rank", np.int64), ("start", np.int64)]
    )


def _suffix_sampling_keys(suffixes: np.ndarray) -> np.ndarray:
    """Return a deterministic pseudorandom key for each suffix."""
    return mix64(
        mix64(suffixes["text_no"].astype(np.uint64))
        + suffixes["start"].astype(np.uint64)
    )


def _find_hot_prefixes(candidates: DataFrame, window: int, limit: int) -> np.ndarray:
    """Estimate which prefixes are shared by more than `limit` suffixes. This affects only partitioning, not results."""
    sample_every = max(1, limit // SAMPLES_PER_HOT_PREFIX)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_candidate_suffixes(batches, window, sample_every):
            prefixes, counts = np.unique(suffixes["path"], return_counts=True)
            yield pa.record_batch(
                {"prefix": prefixes.view(np.int64), "n": counts * sample_every}
            )

    prefix_counts = (
        map_text_batches(candidates, count_prefixes, "prefix bigint, n bigint")
        .groupBy("prefix")
        .agg(F.sum("n").alias("n"))
    )
    return np.sort(
        prefix_counts.filter(F.col("n") > limit)
        .toArrow()["prefix"]
        .to_numpy()
        .view(np.uint64)
    )


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return the ``text_no`` and ``start`` of each window that also occurs in a text with a lower rank."""
    spark = candidates.sparkSession
    depths = path_depths(window)
    n_suffixes = candidates.agg(F.sum(F.size("starts"))).first()[0] or 0
    n_tasks = task_count(spark)
    n_groups = n_tasks * max(1, math.ceil(n_suffixes / (n_tasks * GROUP_SUFFIXES)))
    # At most n_suffixes / limit prefixes per depth can exceed the limit, which bounds the broadcast size.
    limit = math.ceil(
        n_suffixes
        / min(n_groups * PREFIXES_PER_GROUP, MAX_BROADCAST_PREFIXES / len(depths))
    )
    hot_prefixes_bc = spark.sparkContext.broadcast(
        _find_hot_prefixes(candidates, window, limit)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_candidate_suffixes(batches, window):
            partition_keys = np.column_stack(
                [suffixes["path"], _suffix_sampling_keys(suffixes)]
            )
            groups = (
                partition_keys[
                    np.arange(len(partition_keys)),
                    split_levels(suffixes["path"], hot_prefixes_bc.value),
                ]
                % n_groups
            )
            order = np.argsort(groups, kind="stable")
            group_starts = np.flatnonzero(run_start_mask(groups[order]))
            payloads = pa.array(
                [
                    chunk.tobytes()
                    for chunk in np.split(suffixes[order], group_starts)[1:]
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "group": groups[order[group_starts]].astype(np.int32),
                    "pack": payloads,
                }
            )

    def mark_duplicates(group: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(
            b"".join(group["pack"].to_numpy()), _suffix_dtype(window)
        )
        paths, ranks = suffixes["path"], suffixes["rank"]
        is_duplicate = ranks > Subtrees.build(paths, depths).least_below(
            ranks, depths[-1]
        )
        should_emit = is_duplicate | (
            split_levels(paths, hot_prefixes_bc.value) == len(depths)
        )
        salted_nodes = pa.array(
            paths[should_emit, -1].view(np.int64), mask=is_duplicate[should_emit]
        )
        columns = {
            name: suffixes[name][should_emit] for name in ("text_no", "rank", "start")
        }
        return pa.table(
            columns
            | {"start": columns["start"].astype(np.int32), "spread_node": salted_nodes}
        )

    groups = (
        map_text_batches(candidates, partition_suffixes, "group int, pack binary")
        .repartitionById(n_tasks, "group")
        .groupBy("group")
    )
    marked = materialize(
        groups.applyInArrow(
            mark_duplicates,
            "text_no bigint, rank bigint, start int, spread_node bigint",
        )
    )
    local_minima = marked.filter("spread_node IS NOT NULL")
    global_minima = local_minima.groupBy("spread_node").agg(
        F.min("rank").alias("first")
    )
    cross_group_duplicates = local_minima.join(global_minima, "spread_node").filter(
        "rank > first"
    )
    return (
        marked.filter("spread_node IS NULL")
        .select("text_no", "start")
        .union(cross_group_duplicates.select("text_no", "start"))
    )


def _remove_spans(piece: pa.RecordBatch) -> dict:
    """Count each text's words and remove its spans."""
    words = split_words(piece["text"], WHITESPACE_TABLE)
    texts = piece["text"].cast(pa.large_binary()).to_pylist()
    word_starts = words.per_text(words.starts)
    for row in np.flatnonzero(piece["spans"].value_lengths().to_numpy()):
        text, offsets = texts[row], np.append(
            word_starts[row] - words.origins[row], len(texts[row])
        )
        boundaries = [
            0,
            *(
                offsets[span[field]]
                for span in piece["spans"][row].as_py()
                for field in ("first", "end")
            ),
            None,
        ]
        texts[row] = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return {"n_words": words.counts, "text": pa.array(texts, pa.binary())}
