"""Benchmark contamination detection by winnowing, using only built-in DataFrame operations.

A window of words contains several k-grams, and their minimum hash is its fingerprint. Adjacent windows usually share a
fingerprint, so a text has far fewer fingerprints than words, while identical windows always have the same one.
Documents are joined to benchmark items on fingerprint, each hit is expanded to its candidate windows, and these are
verified by exact comparison. There are no false negatives, and hash collisions cause no false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.llm.documents import (
    covered_spans,
    select_keyed_texts,
    normalized_words,
    row_key,
    text_or_empty,
    join_texts,
    drop_rows_by_key,
    count_words_in_spans,
)
from cytoweave.llm.screens import selective_join
from cytoweave.runtime import attach, materialize

GRAMS_PER_WINDOW = 4
MIN_GRAM_WORDS = 4


def find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find documents that contain `window` consecutive words of a `benchmark` item (``item_id``, ``text``).

    Texts are tokenized with `normalized_words`. An item shorter than `window` matches if all its words occur
    consecutively; an item with no words never matches. Returns one row per contaminated ``row_key``: ``spans`` holds
    the maximal runs of matched words, as a zero-based ``first`` and an exclusive ``end``, and ``item_ids`` holds the
    sorted distinct ids of the matched items. Items with a null id still match but are omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    windows = materialize(_build_benchmark_windows(benchmark, window))
    prefix_lengths = sorted(
        row.reach for row in windows.select("reach").distinct().collect()
    ) or [window]
    tokenized = select_keyed_texts(docs).select(
        "row_key", normalized_words(F.col("text")).alias("words")
    )
    fingerprints = reduce(
        DataFrame.union,
        (_winnow(tokenized, prefix_length) for prefix_length in prefix_lengths),
    )
    hits = selective_join(
        fingerprints, windows.select("fingerprint", "length").distinct(), "fingerprint"
    )
    hits = hits.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "length")).alias("hits")
    )

    items_by_passage = windows.groupBy("passage").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    matches = attach(
        _expand_hits_to_windows(join_texts(hits, docs)), items_by_passage, ["passage"]
    )
    contaminated = matches.groupBy("row_key").agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
        ).alias("leaked"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return contaminated.select(
        "row_key", covered_spans("leaked").alias("spans"), "item_ids"
    )


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (the matched word count), ``spans`` and ``item_ids`` for every row.

    See `find_contaminated_docs`. Null and empty texts have no words, and long texts are never truncated. Duplicate rows
    and rows with null ids are preserved. An empty benchmark matches nothing, and empty `docs` returns an empty result.
    """
    word_counts = docs.select(
        row_key(),
        F.size(normalized_words(text_or_empty())).cast("long").alias("n_words"),
    )
    joined = attach(
        word_counts,
        find_contaminated_docs(docs, benchmark, window),
        ["row_key"],
        "left",
    )
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    return joined.select(
        "row_key.doc_id",
        "n_words",
        count_words_in_spans("spans").alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contaminated_docs`, preserving all columns."""
    return drop_rows_by_key(docs, find_contaminated_docs(docs, benchmark, window))


def _hash_kgrams(word_hashes: list[Column], window_size: int) -> list[Column]:
    """Hash each k-gram of consecutive word hashes, with k derived from `window_size`."""
    k = min(window_size, max(MIN_GRAM_WORDS, window_size - GRAMS_PER_WINDOW + 1))

    def hash_kgram(start: int) -> Column:
        shifted = (
            F.shiftrightunsigned(word_hash, i % 32)
            for i, word_hash in enumerate(word_hashes[start : start + k])
        )
        return F.xxhash64(reduce(lambda left, right: left.bitwiseXOR(right), shifted))

    return [hash_kgram(start) for start in range(len(word_hashes) - k + 1)]


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _word_hash(offset: int) -> Column:
    return F.xxhash64(F.get("words", F.col("start") + offset))


def _starts(length: Column | int) -> Column:
    last_start = F.size("words") - length
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's windows with ``length``, ``passage`` and the ``fingerprint`` of their first ``reach`` words.

    Documents are winnowed once per distinct ``reach``, so for short items it is rounded down to a power of two.
    """
    items = benchmark.select(
        "item_id", normalized_words(text_or_empty()).alias("words")
    )
    items = items.withColumn(
        "length", F.greatest(F.lit(1), F.least(F.size("words"), F.lit(window)))
    )
    prefix_lengths = [
        window,
        *(1 << power for power in reversed(range((window - 1).bit_length()))),
    ]

    def fingerprint_prefix(prefix_length: int) -> Column:
        fingerprint = _least(
            _hash_kgrams(
                [_word_hash(offset) for offset in range(prefix_length)], prefix_length
            )
        )
        return F.when(
            F.col("length") >= prefix_length,
            F.struct(
                F.lit(prefix_length).alias("reach"), fingerprint.alias("fingerprint")
            ),
        )

    passage = F.array_join(F.slice("words", F.col("start") + 1, "length"), " ").alias(
        "passage"
    )
    windows = items.withColumn("start", _starts(F.col("length"))).withColumn(
        "mark", F.coalesce(*map(fingerprint_prefix, prefix_lengths))
    )
    return windows.select("item_id", "length", passage, "mark.*")


def _winnow(tokenized: DataFrame, window_size: int) -> DataFrame:
    """Return each ``fingerprint`` of each text, with the ``start`` of the first window that selects it.

    A window of `window_size` words selects its rightmost minimum k-gram hash. The selection differs from the previous
    window's if the outgoing hash is smaller than every hash in the window, or if the incoming hash is the minimum.
    """
    offsets = range(-1, window_size)
    hashed_words = tokenized.withColumn("start", _starts(window_size)).select(
        "row_key",
        "start",
        *(_word_hash(offset).alias(f"word_{offset + 1}") for offset in offsets),
    )
    kgrams = _hash_kgrams(
        [F.col(f"word_{offset + 1}") for offset in offsets], window_size
    )
    hashed_kgrams = hashed_words.select(
        "row_key",
        "start",
        *(kgram.alias(f"gram_{i}") for i, kgram in enumerate(kgrams)),
    )
    outgoing_hash, *window_hashes = (F.col(f"gram_{i}") for i in range(len(kgrams)))
    min_hash = _least(window_hashes)
    is_new = (
        (F.col("start") == 0)
        | (outgoing_hash < min_hash)
        | (window_hashes[-1] == min_hash)
    )
    # Use explode because a filter would be pushed down below the projections and rehash every word several times.
    return hashed_kgrams.select(
        "row_key",
        "start",
        F.explode(F.when(is_new, F.array(min_hash))).alias("fingerprint"),
    )


def _expand_hits_to_windows(hit_texts: DataFrame) -> DataFrame:
    """Expand fingerprint hits to candidate windows, with ``first`` and ``last`` word positions and ``passage``."""
    windows = F.expr(f"""
        flatten(transform(hits, hit -> transform(
            filter(sequence(hit.start, hit.start + {GRAMS_PER_WINDOW - 1}), first -> first + hit.length <= size(words)),
            first -> named_struct(
                'first', first,
                'last', first + hit.length - 1,
                'passage', array_join(slice(words, first + 1, hit.length), ' ')))))
    """)
    return hit_texts.withColumn("words", normalized_words(F.col("text"))).select(
        "row_key", F.inline(windows)
    )
