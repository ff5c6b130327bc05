"""Helpers for keying document rows and joining results computed on narrow tables back to them."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoweave.runtime import attach, materialize

WHITE_SPACE = " \t\n\v\f\r"
NON_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def whitespace_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def normalized_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing the ASCII letters."""
    spaces = " " * len(NON_ALPHANUMERIC)
    normalized = F.translate(
        text, string.ascii_uppercase + NON_ALPHANUMERIC, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def covered_spans(starts_col: str, width: int = 1) -> Column:
    """Merge `width`-word windows at the sorted positions in `starts_col` into maximal spans [``first``, ``end``)."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            starts_col,
            lambda start, i: F.coalesce(
                F.abs(F.get(starts_col, i + step) - start) > width, F.lit(True)
            ),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("first"), (last + width).alias("end")),
    )


def count_words_in_spans(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.expr("0L"), lambda total, span: total + span["end"] - span["first"]
    )


def row_key() -> Column:
    """Build a compact, non-null join key that is equal for rows with the same id and text. Sorts by id, nulls last."""
    fields = (
        doc_id().isNull().alias("unnamed"),
        doc_id().alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return F.struct(*fields).alias("row_key")


def passthrough_struct(
    docs: DataFrame, carried: Sequence[Column | str], result_cols: Sequence[str]
) -> Column:
    """Pack ``doc_id`` and the `carried` columns into a ``row`` struct.

    Passthrough columns whose names conflict with `result_cols` (case-insensitively) are dropped.
    """
    names = (
        name
        for name in docs.select(*carried).columns
        if name.lower() not in ("doc_id", *result_cols)
    )
    fields = (F.struct(*carried)[name].alias(name) for name in names)
    return F.struct(doc_id().alias("doc_id"), *fields).alias("row")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text`` for every row."""
    return docs.select(row_key(), text_or_empty().alias("text"))


def join_texts(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to a narrow table with a unique ``row_key``. If it is small, unmatched texts are not shuffled."""
    return attach(select_keyed_texts(docs), keyed_df, ["row_key"]).dropDuplicates(
        ["row_key"]
    )


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose ``row_key`` is in `keys_to_drop`, preserving all columns."""
    return attach(
        _wrap_in_struct(docs), keys_to_drop.select("row_key"), ["row_key"], "left_anti"
    ).select("row.*")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags` (``row_key`` and ``kept`` for each row), keeping one row per duplicated key."""
    key_stats = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicated = materialize(key_stats.filter("NOT kept OR n_rows > 1"))
    unique_rows = drop_rows_by_key(docs, dropped_or_duplicated)
    duplicate_keys = dropped_or_duplicated.filter("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unique_rows
    canonical_row = F.min_by("row", F.to_json("row")).alias("row")
    return unique_rows.union(
        attach(_wrap_in_struct(docs), duplicate_keys, ["row_key"])
        .groupBy("row_key")
        .agg(canonical_row)
        .select("row.*")
    )


def with_cumulative_offset(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add ``offset``, the total `size` of the preceding rows in the group, ordered by `bucket` and then `order_by`.

    The prefix sum runs in two stages, within buckets and then across them, so no task has to sort a whole group.
    """
    df = df.withColumn("stretch", bucket)
    keys = [*group_by, "stretch"]
    bucket_totals = df.groupBy(*keys).agg(F.sum(size).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("stretch")
    ) - F.col("total")
    local_offset = F.sum(size).over(Window.partitionBy(*keys).orderBy(*order_by)) - size
    joined = df.join(bucket_totals.select(*keys, bucket_offset.alias("before")), keys)
    return joined.withColumn("offset", F.col("before") + local_offset).drop(
        "stretch", "before"
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the caller's columns in a ``row`` struct to avoid name conflicts with internal columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))
