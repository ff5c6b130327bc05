"""Collocation extraction from exact n-gram counts: phrases that occur more often than their parts would suggest.

Frequent words are ranked by frequency, and each text block is encoded as a sequence of these ids, with gaps for
delimiters and rare words. Adjacent id pairs are counted in `pair_tiles`. The frequent pairs are then ranked and replace
the words in the sequences, so two adjacent ids now overlap to form a trigram, and so on. A phrase is at most as
frequent as its parts, so this pruning misses no frequent phrase, and the sequences shrink quickly.

Each block emits one partial count per distinct word or pair. The counts are hash-partitioned into *lanes*, which sum
them and later return the ranks of the frequent keys. This avoids hot keys for common languages or phrases, and no
vocabulary is broadcast. Each key is shuffled only once: responses refer to it by its position in the block's key
counts, and integers are encoded as `varints`. The sequences are never shuffled: they are bucketed, and each level's
sequences are released once the next level is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.arrow import (
    Columns,
    KernelOutput,
    map_bucketed_cogroups,
    map_cogroups,
    map_groups,
    packed,
    to_batch,
    unpack_arrays,
)
from cytoweave.llm.documents import text_or_empty
from cytoweave.llm.pair_tiles import (
    ID_BITS,
    count_pairs,
    encode_pair_addresses,
    decode_pair_address,
)
from cytoweave.llm.text_blocks import (
    BLOCK_BYTES,
    BLOCKS_PER_FILE,
    map_text_blocks,
    texts_to_bytes,
)
from cytoweave.llm.varints import from_gaps, from_varints, to_gaps, to_varints
from cytoweave.llm.words import concat_ranges, map_text_batches
from cytoweave.operators.ordering import with_row_number, with_group_row_number
from cytoweave.runtime import Lookup, materialize, materialize_bucketed, task_count
from cytoweave.scratch import ScratchGroup

UNKNOWN_LANGUAGE = "und"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
LANE_OCCURRENCES = 2_000_000

_GAP_ID = -1
_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()
_BLOCK_SCHEMA = "lang string, n_words bigint, content binary"


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find phrases of 2 to `max_words` words that occur at least `min_count` times in a language, ranked by cohesion.

    Texts are ASCII-lowercased and split into words on spaces and tabs. Phrases never span `PHRASE_DELIMITERS`, and
    overlapping occurrences are all counted. A phrase is dropped if a longer frequent phrase contains it and accounts
    for at least `nested_percent` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, its ``count``, the language's ``n_words``, and the ``score``, ``left_count``
    and ``right_count`` from `min_score_split`. Ranks start at 1 and are ordered by descending score, descending count
    and then the phrase's bytes.

    Only ``lang`` and ``text`` are read, so other columns cannot cause name conflicts. A null language becomes
    `UNKNOWN_LANGUAGE` and a null text is treated as empty. Texts are never truncated, duplicate rows are each counted,
    and empty input returns an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words and occurs at least once.")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = docs.select(lang, text_or_empty().alias("text"))
    blocks, scratch = _materialize_bucketed_blocks(
        map_text_blocks(texts, _dictionary_encode_words, _BLOCK_SCHEMA, block_bytes)
    )
    lang_totals = Lookup(
        blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words")), ["lang"]
    )
    levels = list(
        _decode_phrases(
            _iter_frequent_ngrams(
                blocks,
                scratch,
                lang_totals.extent("n_words").total,
                min_count,
                max_words,
            )
        )
    )
    pruned_levels = (
        _drop_nested_phrases(level, next_level, nested_percent)
        for level, next_level in zip_longest(levels, levels[1:])
    )
    phrases = lang_totals.attach(reduce(DataFrame.unionByName, pruned_levels))
    min_split = min_score_split(
        F.col("count"), F.col("n_words"), F.col("heads"), F.col("tails")
    ).alias("cut")
    scored = (
        phrases.select("lang", "phrase", "count", "n_words", min_split)
        .select("*", "cut.*")
        .drop("cut", "n_left")
    )
    order = [F.desc("score"), F.desc("count"), "phrase"]
    return with_group_row_number(materialize(scored), ["lang"], order, "rank", start=1)


def min_score_split(
    count: Column, n_words: Column, prefix_counts: Column, suffix_counts: Column
) -> Column:
    """Return the two-way split with the lowest ``score``, 1000 * count * n_words // (left_count * right_count).

    `prefix_counts` and `suffix_counts` hold the counts of the parts before and after each split point. Ties go to the
    first split. Products are exact up to 38 digits.
    """

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(19, 0)")

    def score_split(left_count: Column, index: Column) -> Column:
        score = F.call_function(
            "div",
            to_decimal(count) * to_decimal(n_words) * 1000,
            to_decimal(left_count) * to_decimal(suffix_counts[index]),
        )
        part_counts = left_count.alias("left_count"), suffix_counts[index].alias(
            "right_count"
        )
        return F.struct(score.alias("score"), (index + 1).alias("n_left"), *part_counts)

    return F.array_min(F.transform(prefix_counts, score_split))


def _materialize_bucketed_blocks(blocks: DataFrame) -> tuple[DataFrame, ScratchGroup]:
    """Materialize one level's sequences and return them with the scratch group that releases their storage."""
    with ScratchGroup(blocks.sparkSession).collecting() as scratch:
        return materialize_bucketed(blocks, ["block"], BLOCKS_PER_FILE), scratch


def _iter_frequent_ngrams(
    blocks: DataFrame,
    scratch: ScratchGroup,
    n_occurrences: int,
    min_count: int,
    max_words: int,
) -> Iterator[DataFrame]:
    """Yield the frequent n-grams of each length from 1 up, with ``key``, ``count`` and ``id`` (by descending count)."""
    blocks = blocks.select("block", "content")
    for length in range(1, max_words + 1):
        n_lanes = max(
            task_count(blocks.sparkSession), n_occurrences // LANE_OCCURRENCES
        )
        with scratch.collecting() as level_scratch:
            frequent = materialize(
                _count_frequent_keys(blocks, length == 1, n_lanes, min_count)
            )
        key_counts = frequent.filter("block IS NULL").select(
            "lane", F.posexplode("totals").alias("slot", "key", "count")
        )
        order = [F.desc("count"), "key"]
        # Give each language a contiguous range of word ids so that its common words share a tile.
        ranked = with_row_number(
            key_counts,
            order if length > 1 else [_split_word_and_lang()[1], *order],
            "id",
        )
        yield ranked.drop("lane", "slot")
        if length < max_words:
            n_ids, n_occurrences = ranked.agg(
                F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
            ).first()
            if n_ids >> ID_BITS:
                raise ValueError(
                    f"{n_ids:,} phrases of {length} words are too many to pair; raise min_count."
                )
            id_requests = frequent.filter("block IS NOT NULL").drop("totals")
            ids = ranked.select("lane", "slot", "id")
            id_mappings = map_cogroups(
                id_requests,
                ids,
                ["lane"],
                _lookup_frequent_ids,
                "block bigint, places binary, ids binary",
            )
            remap_ids = partial(_remap_sequence_ids, n_lanes=n_lanes)
            blocks, scratch = _materialize_bucketed_blocks(
                map_bucketed_cogroups(
                    blocks, id_mappings, "block", remap_ids, "content binary"
                )
            )
        level_scratch.release()


def _split_word_and_lang() -> Column:
    return F.split(F.col("key").cast("string"), " ", 2)


def _decode_phrases(levels: Iterator[DataFrame]) -> Iterator[DataFrame]:
    """Yield each level of pairs with ``lang``, ``phrase`` and the prefix and suffix counts at each split point."""
    word = _split_word_and_lang()[0]
    lang = _split_word_and_lang()[1]
    empty_array = F.array().cast("array<bigint>")
    decoded = next(levels).withColumns(
        {
            "lang": lang,
            "phrase": word,
            "word": word,
            "heads": empty_array,
            "tails": empty_array,
        }
    )
    for level in levels:
        prefixes = decoded.selectExpr(
            "id AS left", "lang", "phrase", "array_append(heads, count) AS heads"
        )
        suffixes = decoded.selectExpr(
            "id AS right", "word", "array_prepend(tails, count) AS tails"
        )
        joined = (
            level.select("*", *decode_pair_address(F.col("key")))
            .join(prefixes, "left")
            .join(suffixes, "right")
        )
        decoded = materialize(
            joined.withColumn("phrase", F.concat_ws(" ", "phrase", "word"))
        )
        yield decoded


def _drop_nested_phrases(
    phrases: DataFrame, next_level: DataFrame | None, nested_percent: int
) -> DataFrame:
    """Drop phrases for which a single longer phrase accounts for at least `nested_percent` percent of occurrences.

    Checking `next_level` is enough, because the most frequent containing phrase is only one word longer.
    """
    if next_level is None:
        return phrases
    subphrases = next_level.select(
        F.explode(F.array("left", "right")).alias("id"), "count"
    )
    joined = phrases.join(
        subphrases.groupBy("id").agg(F.max("count").alias("around")), "id", "left"
    )
    return joined.filter(
        F.col("around").isNull()
        | (100 * F.col("around") < nested_percent * F.col("count"))
    ).drop("around")


def _dictionary_encode_words(blocks: Iterator[pa.Table]) -> KernelOutput:
    """Encode each language in a block as a dictionary of ``"<word> <lang>"`` keys and a sequence of word ids."""
    for block in blocks:
        by_lang = block.group_by("lang", use_threads=False).aggregate(
            [("text", "list")]
        )
        for lang, texts in zip(by_lang["lang"].to_pylist(), by_lang["text_list"]):
            # The delimiter becomes its own token. It comes first, so its dictionary index minus one is `_GAP_ID`.
            normalized = (
                b"\n".join([b"", *texts_to_bytes(texts.values)])
                .translate(_NORMALIZATION_TABLE)
                .replace(b"\n", b" \n ")
            )
            words = pc.split_pattern(
                pa.array([normalized], pa.large_binary()), " "
            ).values
            encoded = words.filter(
                pc.greater(pc.binary_length(words), 0)
            ).dictionary_encode()
            ids = encoded.indices.to_numpy() - 1
            lang_and_separator = pa.array([lang, " "], pa.large_binary())
            keys = pc.binary_join_element_wise(
                encoded.dictionary[1:], *lang_and_separator
            )
            content = packed(ids=_encode_byte_planes(ids), words=keys)
            yield {
                "lang": lang,
                "n_words": np.count_nonzero(ids != _GAP_ID),
                "content": content,
            }


def _encode_byte_planes(ids: np.ndarray) -> np.ndarray:
    """Split ids into byte planes, least significant first, with gaps stored as 0. The high planes compress well."""
    return (ids - _GAP_ID).astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()


def _decode_sequence(block: dict[str, pa.Array]) -> np.ndarray:
    return block["ids"].to_numpy().reshape(4, -1).T.ravel().view("<i4") + _GAP_ID


def _find_adjacent_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and encoded addresses of all pairs of adjacent non-gap ids."""
    positions = np.flatnonzero((sequence[:-1] != _GAP_ID) & (sequence[1:] != _GAP_ID))
    return positions, encode_pair_addresses(
        sequence[positions], sequence[positions + 1]
    )


def _count_frequent_keys(
    blocks: DataFrame, is_word_level: bool, n_lanes: int, min_count: int
) -> DataFrame:
    """Count words or pairs and return the ``totals`` of the frequent ones per ``lane``, in rows with a null ``block``.

    The other rows map the frequent keys' positions in a block's key counts (``places``) to their indices in the totals
    (``slots``).
    """
    count_fields = (
        "words map<binary, int>" if is_word_level else "pairs binary, counts binary"
    )
    schema = StructType.fromDDL(f"block bigint, lane bigint, {count_fields}")
    arrow_schema = to_arrow_schema(schema)

    def count_block_keys(batches):
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                yield to_batch(
                    {
                        "block": block_id,
                        **_partition_block_counts(
                            unpack_arrays(content.as_py()), n_lanes
                        ),
                    },
                    arrow_schema,
                )

    merged_schema = f"block bigint, totals map<{'binary' if is_word_level else 'bigint'}, bigint>, places binary, slots binary"
    partial_counts = map_text_batches(blocks, count_block_keys, schema)
    return map_groups(
        partial_counts,
        ["lane"],
        partial(_merge_partial_counts, min_count=min_count),
        merged_schema,
    )


class _BlockKeyCounts(NamedTuple):
    """A block's key counts, sorted by lane and key. Keys are word indices at the first level, then pair addresses."""

    lanes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: dict[str, pa.Array], n_lanes: int) -> _BlockKeyCounts:
        ids = _decode_sequence(block)
        if "words" in block:
            keys = np.arange(len(block["words"]))
            counts = np.bincount(ids[ids != _GAP_ID])
            hashes = pd.util.hash_array(
                block["words"].to_numpy(zero_copy_only=False), categorize=False
            )
        else:
            keys, counts = count_pairs(_find_adjacent_pairs(ids)[1])
            hashes = pd.util.hash_array(keys)
        lanes = (hashes % n_lanes).astype(np.min_scalar_type(n_lanes))
        order = np.lexsort((keys, lanes))
        return cls(lanes[order], keys[order], counts[order])


def _partition_block_counts(block: dict[str, pa.Array], n_lanes: int) -> dict:
    """Partition a block's key counts into one row per non-empty lane."""
    key_counts = _BlockKeyCounts.of(block, n_lanes)
    lanes, lengths = np.unique(key_counts.lanes, return_counts=True)
    if "words" in block:
        words = block["words"].to_numpy(zero_copy_only=False)[key_counts.keys]
        return {
            "lane": lanes,
            "words": _to_map_array(words, key_counts.counts, lengths),
        }
    return {
        "lane": lanes,
        "pairs": to_gaps(key_counts.keys, lengths),
        "counts": to_varints(key_counts.counts, lengths),
    }


def _to_map_array(
    keys: np.ndarray, values: np.ndarray, lengths: np.ndarray | list[int]
) -> pa.Array:
    return pa.MapArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(keys), values
    )


def _merge_partial_counts(lane: Columns, min_count: int) -> KernelOutput:
    if hasattr(lane, "words"):
        key_indices = lane.words.key_no
        keys = lane.words.keys
        counts = lane.words.value
        lengths = np.bincount(lane.words.row)
    else:
        key_indices, keys = pd.factorize(from_gaps(lane.pairs)[0])
        counts, lengths = from_varints(lane.counts)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, counts.astype(np.int64))
    frequent_indices = np.flatnonzero(totals >= min_count)
    is_frequent = totals[key_indices] >= min_count
    if len(frequent_indices) == 0:
        return
    frequent_totals = _to_map_array(
        keys[frequent_indices], totals[frequent_indices], [len(frequent_indices)]
    )
    yield {"block": None, "totals": frequent_totals, "places": None, "slots": None}
    rows, n_frequent = np.unique(
        np.repeat(np.arange(len(lengths)), lengths)[is_frequent], return_counts=True
    )
    positions = to_gaps(concat_ranges(0, lengths)[is_frequent], n_frequent)
    slots = to_varints(
        np.searchsorted(frequent_indices, key_indices[is_frequent]), n_frequent
    )
    yield {
        "block": lane.block[rows],
        "totals": None,
        "places": positions,
        "slots": slots,
    }


def _lookup_frequent_ids(asking: Columns, ranked: Columns) -> KernelOutput:
    """Look up the ids of each block's frequent keys in this lane."""
    slots, lengths = from_varints(asking.slots)
    ids = ranked.id[np.argsort(ranked.slot)][slots]
    yield {
        "block": asking.block,
        "places": pa.array(asking.places),
        "ids": to_varints(ids, lengths),
    }


def _remap_sequence_ids(stored: Columns, legend: Columns, n_lanes: int) -> KernelOutput:
    """Replace frequent words or pairs with their ids. Drop isolated ids, which form no pair, and repeated gaps."""
    if len(legend.lane) == 0:
        return
    block = unpack_arrays(stored.content[0])
    old_ids, key_counts, (positions, lengths) = (
        _decode_sequence(block),
        _BlockKeyCounts.of(block, n_lanes),
        from_gaps(legend.places),
    )
    frequent_keys = key_counts.keys[
        np.repeat(np.searchsorted(key_counts.lanes, legend.lane), lengths) + positions
    ]
    starts, keys = (
        (np.arange(len(old_ids)), old_ids.astype(np.int64))
        if "words" in block
        else _find_adjacent_pairs(old_ids)
    )
    new_ids = np.full(len(old_ids) + 1, _GAP_ID, np.int32)
    new_ids[starts] = np.append(from_varints(legend.ids)[0], _GAP_ID)[
        pd.Index(frequent_keys).get_indexer(keys)
    ]
    has_id = new_ids != _GAP_ID
    is_paired = has_id & (np.roll(has_id, 1) | np.roll(has_id, -1))
    if is_paired.any():
        yield {
            "content": packed(
                ids=_encode_byte_planes(new_ids[is_paired | np.roll(is_paired, 1)])
            )
        }
