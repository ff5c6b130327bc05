"""Exact deduplication of documents by text, using only built-in DataFrame operations.

Rows are grouped by a 128-bit hash of their text. Only groups with more than one row are verified: they are regrouped by
the full text, so even a crafted hash collision cannot merge different texts.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.llm.documents import (
    passthrough_struct,
    filter_kept_rows,
    row_key,
    text_or_empty,
)
from cytoweave.runtime import attach, join_skewed, materialize

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, *carried: Column, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the kept row's id), ``group_size``, ``kept`` and `carried` columns.

    Among rows with the same text, the one with the smallest id is kept, or the largest with ``keep="largest"``.
    Null and empty texts are treated as equal, and texts are never truncated. A row with a null id is kept only if its
    group has no non-null id. Duplicate rows are each counted, and exactly one row per group is kept. Empty input
    returns an empty result. Other columns are ignored, and `carried` columns whose names conflict with an output column
    are dropped.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest".')
    row = passthrough_struct(docs, carried, ["keep_id", "group_size", "kept"])
    hashed = docs.select(
        F.unhex(F.md5(text_or_empty())).alias("hash"),
        text_or_empty().alias("text"),
        row,
    )
    hash_groups = materialize(
        hashed.groupBy("hash").agg(
            F.count("*").alias("group_size"), F.first("row").alias("row")
        )
    )
    singletons = hash_groups.filter("group_size = 1").selectExpr(
        "row", "row.doc_id AS keep_id", "group_size", "true AS kept"
    )

    candidates = attach(
        hashed,
        hash_groups.filter("group_size > 1").select("hash"),
        ["hash"],
        "left_semi",
    )
    candidates = materialize(
        candidates.withColumn("row_no", F.monotonically_increasing_id())
    )
    id_col = F.col("row.doc_id")
    sort_key = F.struct(
        id_col.isNull(),
        id_col if keep == "smallest" else F.bitwise_not(id_col),
        "row_no",
    )
    text_groups = candidates.groupBy("hash", "text").agg(
        F.count("*").alias("group_size"),
        F.min_by(F.struct(id_col.alias("id"), "row_no"), sort_key).alias("keeper"),
    )
    verified = join_skewed(candidates, text_groups, ["hash", "text"])
    verified = verified.selectExpr(
        "row", "keeper.id AS keep_id", "group_size", "row_no = keeper.row_no AS kept"
    )
    return singletons.union(verified).select("row.*", "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate `docs` by text with `find_exact_duplicates`, preserving all columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, row_key(), keep=keep))
