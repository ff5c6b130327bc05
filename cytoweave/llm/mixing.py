"""Mixing sources to target weights with a low-discrepancy schedule, in built-in DataFrame operations only.

Each source's documents are shuffled, laid end to end once per epoch and cut into blocks of equally many words. The
training stream is a row of slots, one block each. A slot belongs to the source in whose stretch of the cumulative
weights its van der Corput point falls, so any run of slots holds the sources in nearly their target proportions.
A source's n-th slot is filled with its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.functions.columns import each_below
from cytoweave.llm.documents import (
    doc_id,
    whitespace_words,
    text_or_empty,
    with_cumulative_offset,
)
from cytoweave.runtime import attach, materialize, task_count

BLOCK_WORDS = 2048
POINTS_PER_CELL = 1024


@dataclass(frozen=True)
class Mixture:
    """A planned mix.

    * `sources`: ``source``, ``source_size``, ``weight`` and ``target``, in words.
    * `rows`: ``row_no``, ``doc_id``, ``source`` and ``size`` of every input row.
    * `pieces`: the training stream, to be read by rising ``slot`` and ``slot_offset``. A piece is ``n_words`` words of
      the row ``row_no`` (``doc_id``), from ``first_word`` on.
    """

    sources: DataFrame
    rows: DataFrame
    pieces: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """For every input row: its size, its source's size and target, and the words taken, repeats counted."""
        taken = self.pieces.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = attach(
            self.rows,
            self.sources.select("origin", "source_size", "target"),
            ["origin"],
        )
        used = rows.join(taken, "row_no", "left").fillna(0, "taken")
        return used.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The rows of `docs`, from which the mix was planned, once for each epoch in which it takes from them.

        The document at which a source reaches its target stays whole, and documents without words go with their place
        in the shuffled order. If the target is reached among rows with the same id, text and source, one of them stands
        for as many as are taken. No other text is shuffled; `interleaved` puts the rows into the order of the stream.
        """
        places = self.pieces.groupBy("origin", "epoch", "draw").agg(
            F.count_if(F.col("first_word") == 0).alias("n")
        )
        last = places.groupBy("origin").agg(
            F.max(F.struct("epoch", "draw", "n")).alias("last")
        )
        at_last = _draw(F.col("last.epoch"), self.seed) == F.col("last.draw")
        ends = (
            attach(self.rows, last, ["origin"])
            .filter(at_last)
            .groupBy("origin", "last")
        )
        ends = materialize(ends.agg((F.count("*") > F.col("last.n")).alias("is_cut")))

        rows = attach(
            docs.select(*_identity_columns(), F.struct("*").alias("row")),
            ends,
            ["origin"],
        )
        place = F.struct("epoch", "draw")
        end = F.struct("last.epoch", "last.draw")
        passes = _explode_epochs(rows, F.col("last.epoch"), self.seed)
        taken = passes.filter(
            (place < end) | ((place == end) & ~F.col("is_cut"))
        ).select("row.*")
        if ends.filter("is_cut").isEmpty():
            return taken
        cut = rows.filter(F.col("is_cut") & at_last).groupBy("origin", "last.n")
        chosen = cut.agg(F.min_by("row", F.to_json("row")).alias("row"))
        return taken.union(chosen.select("row", each_below(F.col("n"))).select("row.*"))


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """A `weight` for `plan_mixture` that looks sources up by name."""
    table = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(table.cast("map<string,double>")[F.col("source")], F.lit(default))


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Plan a stream of `share` times all words in which the values of ``source`` stand in proportion to `weight`.

    `weight` is an expression on ``source``, ``source_size`` and ``source_no``, the rank from 0 by code point. A target
    stops at `max_epochs` times its source's size and the excess goes to the others by weight. Every source gives
    exactly its target, rounded to a word. The plan depends on the rows and `seed`, not on their order or partitions.

    A null source is a source of its own and ranks last. Null, zero and negative weights leave a source out. Null and
    empty texts have size 0 and give nothing; a long text spans as many blocks as it needs. Repeated rows and rows
    with a null id count like any other, and further columns are ignored, whatever their names. Without rows, all
    tables are empty.
    """
    if share < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive."
        )
    rows = docs.select(*_identity_columns(), _word_count().alias("size"))
    rows = materialize(
        rows.select(
            "*", "origin.source", F.monotonically_increasing_id().alias("row_no")
        )
    )
    sources = materialize(
        _with_block_counts(
            _compute_source_targets(rows, weight, share, max_epochs), block_words
        )
    )
    passes = _explode_epochs(
        rows.filter("size > 0"), F.lit(math.ceil(max_epochs) - 1), seed
    )
    return Mixture(
        sources, rows, _split_epochs_into_blocks(passes, sources, block_words), seed
    )


def interleave_documents(
    mixed: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """``doc_id``, ``text`` and ``place`` of every row, where rising places give the order of the training stream.

    The rows of `Mixture.documents` are their own plan: a source's size there is its target, and the n-th copy of a
    document is its n-th epoch. A document stands whole where its first word is scheduled, so every prefix holds the
    sources nearly in proportion, and a document comes again only after all others of its source have come.

    A null source is one of its own, ids may be null, a text without words takes the place of one word, further columns
    are ignored, and no rows give no rows. `mixed` should be read straight from Parquet, or it is stored first.
    """
    mixed, rows = _with_row_addresses(mixed)
    sources = materialize(
        _with_block_counts(
            _compute_source_targets(rows, F.col("source_size"), share=1, max_epochs=1),
            block_words,
        )
    )
    copies = with_cumulative_offset(
        rows, ["identity"], F.col("row_no.file"), ["row_no"], F.lit(1)
    )
    passes = copies.withColumn("epoch", F.col("offset").cast("int")).withColumn(
        "draw", _draw(F.col("epoch"), seed)
    )
    firsts = _split_epochs_into_blocks(
        materialize(passes.drop("offset")), sources, block_words
    ).filter("first_word = 0")
    places = firsts.select(
        "row_no.*", (F.col("slot") * block_words + F.col("slot_offset")).alias("place")
    )
    texts = mixed.select(doc_id().alias("doc_id"), "text", *_row_address())
    return attach(texts, places, ["file", "row"]).drop("file", "row")


def _with_row_addresses(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`docs` with a distinct `_address` for each row, and their stored outlines, in which that is the ``row_no``."""
    outline = (
        *_identity_columns(),
        F.greatest(_word_count(), F.lit(1)).alias("size"),
        F.struct(*_row_address()).alias("row_no"),
    )
    try:
        rows = docs.select(*outline)
    except AnalysisException:
        return _with_row_addresses(materialize(docs))
    identity = F.xxhash64("origin", "doc_id", "text_hash").alias("identity")
    rows = materialize(rows.select("*", "origin.source", identity))
    n_rows, n_addresses = rows.agg(
        F.count("*"), F.count_distinct("row_no.file", "row_no.row")
    ).first()
    return (
        (docs, rows)
        if n_rows == n_addresses
        else _with_row_addresses(materialize(docs))
    )


def _row_address() -> list[Column]:
    """Where a row lies in a Parquet table. Unlike a row counter, it tells identical rows apart alike in every scan."""
    return [
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _split_epochs_into_blocks(
    passes: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Lay each source's passes end to end, cut them at the borders of its blocks and give these their slots."""
    n_bits = task_count(passes.sparkSession).bit_length() + 1
    stretch = F.struct("epoch", F.shiftright("draw", 64 - n_bits).alias("draws"))
    placed = with_cumulative_offset(
        passes, ["origin"], stretch, ["draw", "doc_id", "size", "row_no"], F.col("size")
    )
    blocks = F.expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    filled = placed.withColumn("block", F.explode(blocks)).join(
        _assign_block_slots(sources, n_bits), ["origin", "block"]
    )

    offset = F.col("offset")
    block_start = F.col("block") * block_words
    start = F.greatest(offset, block_start)
    end = F.least(offset + F.col("size"), block_start + block_words, "quota")
    cuts = {
        "slot_offset": start - block_start,
        "first_word": start - offset,
        "n_words": end - start,
    }
    return (
        filled.withColumns(cuts)
        .filter("n_words > 0")
        .drop("block", "offset", "size", "quota")
    )


def _identity_columns() -> list[Column]:
    """What tells rows apart. ``origin`` is the source as a join key; inside a struct, null equals null."""
    origin = F.struct(F.col("source").cast("string").alias("source"))
    return [
        doc_id().alias("doc_id"),
        origin.alias("origin"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _word_count() -> Column:
    return F.size(whitespace_words(text_or_empty())).cast("long")


def _draw(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "doc_id", "text_hash")


def _explode_epochs(rows: DataFrame, last_epoch: Column, seed: int) -> DataFrame:
    """Each row once per ``epoch``, with the ``draw`` that places it in that epoch's shuffled order."""
    passes = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    return passes.withColumn("draw", _draw(F.col("epoch"), seed))


def _compute_source_targets(
    rows: DataFrame, weight: Column, share: float, max_epochs: float
) -> DataFrame:
    """Fill all sources to a common level of words per unit of weight, or to their cap if that comes first.

    Taking the sources in the order in which they run full, each gives the level that would use up the budget if just
    those before it were full. The highest of these is the true level.
    """
    sizes = rows.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighted = ranked.withColumn(
        "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    )

    cap = F.col("source_size") * max_epochs * F.signum("weight")
    everything = Window.partitionBy()
    full_at = F.struct(F.try_divide(cap, "weight"), "source_no")
    spent = F.sum(cap).over(Window.orderBy(full_at)) - cap
    open_weight = F.sum("weight").over(Window.orderBy(full_at.desc()))
    budget = F.sum("source_size").over(everything) * share
    levels = weighted.withColumn("level", F.try_divide(budget - spent, open_weight))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return levels.withColumn("target", F.least(cap, level * F.col("weight"))).drop(
        "level"
    )


def _with_block_counts(sources: DataFrame, block_words: int) -> DataFrame:
    """Restate the targets as ``n_blocks``, and their cumulative weights as ``first_point``."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "n_blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    return sources.withColumn(
        "first_point",
        F.sum("n_blocks").over(Window.orderBy("source_no")) - F.col("n_blocks"),
    )


def _assign_block_slots(sources: DataFrame, n_stretch_bits: int) -> DataFrame:
    """The ``slot`` of each ``block`` of each source.

    The first 2^n van der Corput points, times 2^n, are the numbers below 2^n with their bits reversed. Each occurs
    once, so a source gets exactly as many slots as it has blocks. Slots beyond the last source's points stay unused.
    """
    n_bits = max(1, (sources.agg(F.sum("n_blocks")).first()[0] or 0).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    cells = f"sequence(first_point div {POINTS_PER_CELL}, (first_point + n_blocks - 1) div {POINTS_PER_CELL})"
    shares = sources.filter("n_blocks > 0").withColumn("cell", F.explode(F.expr(cells)))
    owned = points.withColumn("cell", F.expr(f"point div {POINTS_PER_CELL}")).join(
        shares, "cell"
    )
    owned = owned.filter(
        "point >= first_point AND point < first_point + n_blocks"
    ).select("origin", "slot", "quota")
    ranked = with_cumulative_offset(
        owned,
        ["origin"],
        F.shiftright("slot", max(0, n_bits - n_stretch_bits)),
        ["slot"],
        F.lit(1),
    )
    return ranked.withColumnRenamed("offset", "block")
