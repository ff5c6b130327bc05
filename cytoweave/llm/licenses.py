"""Detect license notices using exact phrase matching and an exact set-similarity join against templates.

Tokens are word bigrams. For each template size, texts are split into overlapping blocks so that any span of that size
fits within one block. A block matches a template if it contains a given fraction of the template's tokens. Tokens are
ordered by ascending corpus frequency, and blocks are joined to templates only on the rarest few (prefix filtering).
Length and positional filters prune pairs that cannot reach the threshold, and the remaining candidates are verified
exactly. None of the filters introduces false negatives. Words are compared by their bytes, not by hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import to_list_array
from cytoweave.llm.documents import doc_id, text_or_empty
from cytoweave.llm.license_notices import TEMPLATES, Notice
from cytoweave.llm.words import (
    NORMALIZED_TABLE,
    Words,
    distinct,
    map_texts,
    run_start_mask,
    split_words,
)
from cytoweave.runtime import attach, materialize

_EXTRACTED_SCHEMA = (
    "n_words bigint, places array<struct<phrase:int,word:bigint>>, "
    "blocks array<struct<stride:bigint,word:bigint,tokens:array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Notice] = (),
    templates: Sequence[Notice] = TEMPLATES,
    containment: float = 0.75,
    min_tokens: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase occurrences (``places``) and template ``matches`` for each row.

    Texts are tokenized as in `normalized_words`, with zero-based word offsets. Each entry in ``places`` has the
    ``label`` and starting ``word`` of an exact phrase occurrence; occurrences may overlap. Each entry in ``matches``
    has the template's ``label``, the block's starting ``word``, and ``containment``, the fraction of the template's
    tokens found in the block. A match requires at least `min_tokens` tokens, or all tokens of a shorter template. It is
    flagged as ``overruled`` if an overlapping match covers a strict superset of its tokens, so the most specific of
    several related licenses takes precedence. Both arrays are sorted by word offset.

    Null and empty texts yield zero words and empty arrays; long texts are not truncated. Duplicate rows and rows with
    null IDs are preserved, empty input produces empty output, and extra columns are ignored. Phrases must have at least
    one word and templates at least two.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1.")
    known_words = _tokenize_notices([*phrases, *templates]).spelled().unique()
    phrase_words = _encode_notices(phrases, known_words, min_words=1)
    template_words = _encode_notices(templates, known_words, min_words=2)
    vocabulary = distinct(
        np.concatenate([np.zeros(0, np.int64), *map(_pairs, template_words)])
    )
    token_sets = [
        (_template_stride(words), np.searchsorted(vocabulary, distinct(_pairs(words))))
        for words in template_words
    ]
    token_masks = {stride: np.zeros(len(vocabulary), bool) for stride, _ in token_sets}
    for stride, tokens in token_sets:
        token_masks[stride][tokens] = True

    def extract_features(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], NORMALIZED_TABLE)
        word_ids = _lookup_word_ids(words, known_words)
        occurrences = _find_phrase_occurrences(words, word_ids, phrase_words)
        blocks = _build_token_blocks(words, word_ids, vocabulary, token_masks)
        return {"n_words": words.counts, "places": occurrences, "blocks": blocks}

    rows = map_texts(
        docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text")),
        extract_features,
        _EXTRACTED_SCHEMA,
    )
    rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    blocks = rows.select("row_no", F.inline("blocks"))
    block_matches = _flag_overruled_matches(
        _containment_join(blocks, token_sets, len(vocabulary), containment, min_tokens),
        token_masks,
    )
    match = F.struct(
        "word", _lookup_label(templates, F.col("template")), "containment", "overruled"
    )
    matches = block_matches.groupBy("row_no").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )

    occurrences = F.transform(
        "places",
        lambda x: F.struct(
            x["word"].alias("word"), _lookup_label(phrases, x["phrase"])
        ),
    )
    return rows.join(matches, "row_no", "left").select(
        "doc_id",
        "n_words",
        occurrences.alias("places"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _lookup_label(notices: Sequence[Notice], index: Column) -> Column:
    return (
        F.lit([notice.label for notice in notices])
        .cast("array<string>")[index]
        .alias("label")
    )


def _tokenize_notices(notices: Sequence[Notice]) -> Words:
    return split_words(
        pa.array([notice.text for notice in notices], pa.string()), NORMALIZED_TABLE
    )


def _lookup_word_ids(words: Words, known_words: pa.Array) -> np.ndarray:
    """Return each word's one-based index in `known_words`, or 0 if it is out of vocabulary."""
    return (
        pc.index_in(words.spelled(), known_words)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1
    )


def _encode_notices(
    notices: Sequence[Notice], known_words: pa.Array, min_words: int
) -> list[np.ndarray]:
    words = _tokenize_notices(notices)
    if (words.counts < min_words).any():
        raise ValueError(
            f"{notices[np.argmin(words.counts)]} needs at least {min_words} word(s)."
        )
    return words.per_text(_lookup_word_ids(words, known_words))


def _pairs(numbers: np.ndarray) -> np.ndarray:
    return numbers[:-1] << 32 | numbers[1:]


def _template_stride(template_words: np.ndarray) -> int:
    """Return the smallest power of two greater than or equal to the template length."""
    return 1 << (len(template_words) - 1).bit_length()


def _find_runs_within_texts(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the word runs that stay within one text, and the text index of each such run."""
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    in_bounds = starts + lengths <= words.bounds[text_indices + 1]
    return in_bounds, text_indices[in_bounds]


def _find_phrase_occurrences(
    words: Words, word_ids: np.ndarray, phrases: list[np.ndarray]
) -> pa.Array:
    """Return the phrase index and starting word offset of every phrase occurrence in each text."""
    hits = [np.zeros((0, 3), int)]
    for phrase_index, phrase in enumerate(phrases):
        starts = np.flatnonzero(
            word_ids[: max(0, len(word_ids) - len(phrase) + 1)] == phrase[0]
        )
        starts = starts[
            (word_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
        ]
        hits.append(
            np.column_stack(np.broadcast_arrays(starts, phrase_index, len(phrase)))
        )
    hits = np.concatenate(hits)
    starts, phrase_indices, lengths = hits[np.argsort(hits[:, 0], kind="stable")].T
    in_bounds, text_indices = _find_runs_within_texts(words, starts, lengths)
    fields = [
        phrase_indices[in_bounds].astype(np.int32),
        starts[in_bounds] - words.bounds[text_indices],
    ]
    occurrences = pa.StructArray.from_arrays(fields, ["phrase", "word"])
    return to_list_array(
        occurrences, np.bincount(text_indices, minlength=len(words.counts))
    )


def _build_token_blocks(
    words: Words,
    numbers: np.ndarray,
    vocabulary: np.ndarray,
    token_masks: dict[int, np.ndarray],
) -> pa.Array:
    """Split each text into overlapping blocks two strides long, once per stride.

    Each block keeps only the distinct tokens that occur in templates with that stride.
    """
    token_ids = pc.index_in(_pairs(numbers), pa.array(vocabulary))
    starts = np.flatnonzero(token_ids.is_valid().to_numpy(zero_copy_only=False))
    in_bounds, text_indices = _find_runs_within_texts(words, starts, 2)
    tokens = token_ids.drop_null().to_numpy()[in_bounds]
    offsets = starts[in_bounds] - words.bounds[text_indices]
    postings = [np.zeros((0, 4), np.int64)]
    for (stride, token_mask), lookback in product(token_masks.items(), (0, 1)):
        columns = np.broadcast_arrays(
            text_indices,
            stride,
            np.maximum(offsets // stride - lookback, 0) * stride,
            tokens,
        )
        postings.append(np.column_stack(columns)[token_mask[tokens]])
    text_indices, strides, block_offsets, tokens = np.unique(
        np.concatenate(postings), axis=0
    ).T
    group_starts = np.flatnonzero(
        run_start_mask(text_indices)
        | run_start_mask(strides)
        | run_start_mask(block_offsets)
    )
    block_tokens = to_list_array(
        tokens.astype(np.int32), np.diff(group_starts, append=len(tokens))
    )
    blocks = pa.StructArray.from_arrays(
        [strides[group_starts], block_offsets[group_starts], block_tokens],
        ["stride", "word", "tokens"],
    )
    return to_list_array(
        blocks, np.bincount(text_indices[group_starts], minlength=len(words.counts))
    )


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[int, np.ndarray]],
    n_tokens: int,
    threshold: float,
    min_tokens: int,
) -> DataFrame:
    """Join `blocks` to each ``template`` with the same stride and enough shared tokens, returned as ``common``."""
    counts = np.zeros(n_tokens, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    ):
        counts[token] = count
    ranks = np.argsort(np.argsort(counts, kind="stable"))

    entries = []
    for template_index, (stride, tokens) in enumerate(templates):
        size, token_ranks = len(tokens), sorted(ranks[tokens].tolist())
        required_overlap = max(
            math.ceil(Fraction(str(threshold)) * size), min(min_tokens, size)
        )
        entries += [
            (
                stride,
                token_ranks[i],
                size - i,
                template_index,
                token_ranks,
                required_overlap,
            )
            for i in range(size - required_overlap + 1)
        ]
    schema = "stride bigint, token int, wanted_left int, template int, wanted array<int>, needed int"
    prefix_index = blocks.sparkSession.createDataFrame(entries, schema)
    min_overlap = min((e[-1] for e in entries), default=1)

    rank_lookup = F.split(F.lit(",".join(map(str, ranks)) or "0"), ",").cast(
        "array<int>"
    )
    ranked = blocks.withColumn(
        "tokens", F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    )
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
    )
    candidates = attach(
        ranked.select("*", F.posexplode(prefix).alias("position", "token")),
        prefix_index,
        ["stride", "token"],
    )
    length_filtered = candidates.filter("size(tokens) >= needed")
    position_filtered = length_filtered.filter(
        "least(size(tokens) - position, wanted_left) >= needed"
    )
    verified = position_filtered.withColumn(
        "common", F.array_intersect("tokens", "wanted")
    ).filter("size(common) >= needed")
    containment = F.expr("size(common) / size(wanted) AS containment")
    return materialize(
        verified.select(
            "row_no", "stride", "word", "template", "common", containment
        ).distinct()
    )


def _flag_overruled_matches(matches: DataFrame, strides: Iterable[int]) -> DataFrame:
    """Flag matches whose tokens are a strict subset of an overlapping match's tokens.

    Matches are bucketed by word offset, using the longest block length as the bucket width. Only the same and adjacent
    buckets are compared, which bounds the work per match regardless of how many matches a text has.
    """
    bucket = F.floor(F.col("word") / (2 * max(strides, default=1)))
    spans = matches.withColumns(
        {"end": F.col("word") + 2 * F.col("stride"), "zone": bucket}
    )
    by_bucket = spans.withColumn(
        "zone", F.explode(F.sequence(bucket - 1, bucket + 1))
    ).groupBy("row_no", "zone")
    neighbors = by_bucket.agg(
        F.collect_set(F.struct("word", "end", "common")).alias("rivals")
    )

    def is_overruled_by(other: Column) -> Column:
        overlaps = (other["word"] < F.col("end")) & (F.col("word") < other["end"])
        is_subset = F.size(F.array_except("common", other["common"])) == 0
        return overlaps & (F.size(other["common"]) > F.size("common")) & is_subset

    return spans.join(neighbors, ["row_no", "zone"]).withColumn(
        "overruled", F.exists("rivals", is_overruled_by)
    )
