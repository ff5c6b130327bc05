"""Small synthetic test corpora and the pure-Python tokenizers used by the brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that conflict with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "size",
    "score",
    "kept",
    "hash",
    "words",
    "spans",
    "slot",
    "epoch",
    "_salt",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "...",
    "\0 \0\0",
    "Ää İ ΣΟΦΟΣ 東京 🙂",
    "a\u00a0b a\x0bb a\x1cb",
    "w" * 70_000,
)
# Two words constructed to have the same 64-bit hash.
COLLIDING_WORDS = ("internationalism", "sjthdwwx})d+~w56")


def make_random_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` random words in `text` with tokens unique to `seed`."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates and an ID with two texts."""
    duplicate_row = (900, make_random_text(80, 900), "b")
    return [
        *((800 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (900, make_random_text(80, 901), None),
        (None, make_random_text(80, 900), "b"),
        (None, make_random_text(80, 902), None),
        (None, None, None),
        (-5, make_random_text(120_000, 903), "c"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows.

    By default, also add a column for each name in `CONFLICTING_COLUMN_NAMES`.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_cols = (
        F.lit("extra").alias(name)
        for name in (CONFLICTING_COLUMN_NAMES if add_conflicting_columns else ())
    )
    return spark.createDataFrame(table).select("*", *extra_cols)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def positions_to_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
