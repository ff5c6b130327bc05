"""Test that packing counts into blocks is lossless regardless of row splits, duplicates or ordering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoweave import arrow
from cytoweave.operators import blocks as blocks_module
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.counts import build_dataset
from cytoweave.operators.quality import with_cell_totals
from tests.compare import assert_same_rows


@pytest.fixture
def crowded(spark):
    """Return a skewed dataset with randomly ordered count rows, a third of which belong to cell 0.

    Cells with IDs of 40 and above have no counts, and cell -1 is missing from the cells table.
    """
    rng = np.random.default_rng(0)
    cell_ids = np.where(np.arange(3000) % 3 == 0, 0, rng.integers(-1, 40, 3000))
    genes = rng.choice(
        [-513, -512, -1, 0, 1, 63, 64, 511, 512, 2**40, *range(100, 130)], 3000
    )
    rows = zip(cell_ids.tolist(), genes.tolist(), rng.integers(-1, 5, 3000).tolist())
    rows = spark.createDataFrame(
        [*rows, (1, None, 3), (1, 7, None)],
        "cell_id bigint, feature bigint, umis bigint",
    )
    cells = spark.range(56).selectExpr(
        "id AS cell_id", "id % 2 AS part", "concat('b', id) AS barcode"
    )
    return build_dataset(cells, rows)


@pytest.mark.parametrize(
    "max_rows, keep_empty",
    [(20_000, False), (500, True)],
    ids=["gathered", "summed first"],
)
def test_unpacking_returns_aggregated_counts(
    crowded, monkeypatch, max_rows, keep_empty
):
    monkeypatch.setattr(arrow, "CHUNK_ROWS", 1)
    monkeypatch.setattr(blocks_module, "MAX_ROWS_PER_CELL", max_rows)
    blocks = pack_cells(
        crowded, "part", carry=["barcode"], keep_empty=keep_empty, block_cells=4
    )
    assert (
        blocks.sizes == ((28, 28, 56) if keep_empty else (20, 20, 40))
        and blocks.cells.count() == blocks.sizes.total
    )

    expected = crowded.counts.join(
        with_cell_totals(crowded).cells, "cell_id"
    ).withColumnRenamed("part", "unit")
    unpacked = blocks.counts("barcode")
    assert_same_rows(unpacked, expected.select(*unpacked.columns))

    agg_exprs = F.count("*").alias("n_detected"), F.sum(F.pow("umis", 2)).alias(
        "squares"
    )
    actual = blocks.feature_sums(squares=lambda block: block.umis**2)
    assert_same_rows(actual, expected.groupBy("unit", "feature").agg(*agg_exprs))


def test_empty_counts_produce_no_blocks(crowded):
    blocks = pack_cells(build_dataset(crowded.cells, crowded.counts.limit(0)))
    assert blocks.sizes.total == blocks.cells.count() == blocks.counts().count() == 0


def test_duplicate_and_sparse_gene_ids_are_counted_once(crowded):
    agg_exprs = F.sum("umis").alias("n_count"), F.count("*").alias("n_feature")
    actual = (
        with_cell_totals(crowded)
        .cells.filter("n_count > 0")
        .select("cell_id", "n_count", "n_feature")
    )
    assert_same_rows(actual, crowded.counts.groupBy("cell_id").agg(*agg_exprs))
