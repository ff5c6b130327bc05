"""A count matrix packed into size-bounded blocks of cells, the format used to fit and apply models.

Each block holds all data for its cells, so a pass over the blocks needs no join or shuffle of the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cytoweave.arrow import (
    ARRAYS,
    Columns,
    KernelOutput,
    TaskPlacement,
    map_groups,
    map_rows,
    to_single_row_list_array,
    packed,
)
from cytoweave.dataset import COUNTS, Assay, Dataset
from cytoweave.functions.columns import long_zero, sum_columns, get_type_ddl
from cytoweave.operators.cell_rows import FeatureIndex
from cytoweave.operators.counts import sum_duplicate_counts
from cytoweave.operators.ordering import sampling_hash, with_row_number
from cytoweave.runtime import (
    Extent,
    Lookup,
    checkpoint,
    run_concurrently,
    fits_broadcast,
    task_count,
)

BLOCK_CELLS = 1024
# Spark sends all of a task's blocks to Python at once, up to 64 MB, and the worker then uses several times that memory.
TASK_CELLS = 8 * BLOCK_CELLS
MAX_ROWS_PER_CELL = 20_000
# Packing a count row costs far more than looking up its cell, so if the fraction of rows that belong to the dataset's
# cells is below this threshold, the other rows are filtered out first.
MIN_LOCAL_ROW_FRACTION = 0.8


@dataclass(frozen=True)
class CellBlocks:
    """A dataset's counts, packed into blocks of consecutive cells from the same unit.

    Attributes:
        cells: cell metadata with ``unit``, ``cell_id`` and ``n_count``.
        units: per unit, the number of cells in the metadata (``unit_listed``), the number included in the analysis
            (``unit_cells``) and the total molecule count (``unit_depth``).
        packed: one row per ``unit`` and ``block``, with blocks numbered from 0 within each unit. The per-cell arrays
            are ``cell_ids``, ``depths``, ``draws`` and the passthrough columns. Counts use a compressed sparse column
            (CSC) layout: for each of ``features``, ``starts`` gives the offset into ``rows`` (cell indices within the
            block) and ``umis``. These three arrays are compressed together in the `ARRAYS` column.
        sample_key: the columns that identify a cell within its unit, used to compute its `sampling_hash`.
    """

    cells: DataFrame
    units: Lookup
    packed: DataFrame
    sample_key: tuple[str, ...]
    assay: str
    block_cells: int
    n_tasks: int

    @property
    def feature_type(self) -> str:
        return self.packed.schema["features"].dataType.elementType.simpleString()

    @cached_property
    def sizes(self) -> Extent:
        """The minimum, maximum and total cell count over units, used to choose the strategy of downstream steps."""
        return self.units.extent("unit_cells")

    @cached_property
    def tasks(self) -> Lookup:
        """A lookup table from each unit to the ``tasks`` that hold its blocks."""
        return Lookup(
            self.packed.groupBy("unit").agg(F.collect_set("task").alias("tasks")),
            ["unit"],
        )

    @property
    def most_blocks(self) -> int:
        """The number of blocks in the largest unit."""
        return math.ceil(self.units.extent("unit_listed").most / self.block_cells)

    def entry_schema(self, carried: Sequence[str]) -> str:
        """Return the DDL schema of the `to_long_columns` output with the given passthrough columns."""
        passthrough_fields = (
            f"{name} {self.packed.schema[name].dataType.elementType.simpleString()}"
            for name in carried
        )
        return ", ".join(
            [
                f"cell_id bigint, n_count bigint, feature {self.feature_type}, umis bigint",
                *passthrough_fields,
            ]
        )

    def counts(self, *carried: str) -> DataFrame:
        """Unpack the counts to long format: ``unit``, ``cell_id``, ``n_count``, ``feature``, ``umis`` and `carried`."""

        def unpack(blocks: Iterator[Columns]) -> KernelOutput:
            for block in blocks:
                feature_idx = np.repeat(
                    np.arange(len(block.features)), np.diff(block.starts)
                )
                features = pa.array(block.features).take(feature_idx)
                yield {
                    "unit": block.unit,
                    **to_long_columns(block, block.rows, features, block.umis, carried),
                }

        return map_rows(
            self.packed, unpack, f"unit bigint, {self.entry_schema(carried)}"
        )

    def feature_sums(self, **terms: Callable[[Columns], np.ndarray]) -> DataFrame:
        """Compute ``n_detected`` and the sum of each term per unit and detected feature.

        Each term is a function that takes a block and returns one value per stored count.
        """

        def compute_partial_sums(blocks: Iterator[Columns]) -> KernelOutput:
            for block in blocks:
                sums = {
                    name: np.add.reduceat(term(block), block.starts[:-1])
                    for name, term in terms.items()
                }
                yield {
                    "unit": block.unit,
                    "feature": block.features,
                    "n_detected": np.diff(block.starts),
                    **sums,
                }

        fields = [
            f"unit bigint, feature {self.feature_type}, n_detected bigint",
            *(f"{name} double" for name in terms),
        ]
        partial_sums_df = map_rows(self.packed, compute_partial_sums, ", ".join(fields))
        return partial_sums_df.groupBy("unit", "feature").agg(
            *sum_columns("n_detected", *terms)
        )

    def tallies(self) -> DataFrame:
        """Return per-block histograms: the number of cells ``n`` for each ``feature`` and positive count ``umis``."""

        def compute_histograms(blocks: Iterator[Columns]) -> KernelOutput:
            for block in blocks:
                unique_umis, umi_idx = np.unique(block.umis, return_inverse=True)
                feature_idx = np.repeat(
                    np.arange(len(block.features)), np.diff(block.starts)
                )
                pair_keys, n_cells = np.unique(
                    feature_idx * len(unique_umis) + umi_idx, return_counts=True
                )
                yield {
                    "feature": block.features[pair_keys // len(unique_umis)],
                    "umis": unique_umis[pair_keys % len(unique_umis)],
                    "n": n_cells,
                }

        return map_rows(
            self.packed,
            compute_histograms,
            f"feature {self.feature_type}, umis double, n bigint",
        )

    def as_dataset(self) -> Dataset:
        """Return the cells and their counts as a `Dataset` keyed by ``cell_id``."""
        features = self.packed.select(F.explode("features").alias("feature")).distinct()
        counts = Assay(
            "feature",
            {COUNTS: self.counts().select("cell_id", "feature", "umis")},
            features,
        )
        return Dataset(self.cells, ("cell_id",)).with_assay(self.assay, counts)


def pack_cells(
    dataset: Dataset,
    unit: str | None = None,
    order_by: Sequence[Column | str] = (),
    carry: Sequence[str] = (),
    keep_empty: bool = False,
    block_cells: int = BLOCK_CELLS,
) -> CellBlocks:
    """Split each unit into blocks of at most `block_cells` cells and balance the cells evenly across tasks.

    Count rows are not shuffled individually. The task that reads them first aggregates them into one row per cell,
    and only those rows are joined with the cell metadata and shuffled to their block.

    Args:
        unit: the metadata column that groups cells into units. If omitted, all cells belong to unit 0.
        order_by: the sort order that determines which cells share a block, with ties broken by the cell key. If the
            dataset is not keyed by ``cell_id``, each cell's 0-based position in this order becomes its ``cell_id``.
        carry: metadata columns to pass through to kernels, such as positions. Numeric columns are cast to double.
        keep_empty: whether to include cells with no counts.
    """
    key = list(dataset.cell_key)
    is_included = F.lit(keep_empty) | (F.col("n_count") > 0)
    indexed_cells, feature_index = run_concurrently(
        dataset.cells.sparkSession,
        lambda: _index_cells(dataset, unit, order_by),
        lambda: FeatureIndex.of(dataset),
    )
    units = _compute_unit_sizes(indexed_cells, is_included)
    cells = indexed_cells.filter(is_included)
    placement = _balanced_placement(
        units.extent("unit_listed"), block_cells, task_count(cells.sparkSession)
    )

    rows = dataset.count_rows.select(*key, dataset.feature_key, "umis")
    if units.extent(
        "_own_rows"
    ).total < MIN_LOCAL_ROW_FRACTION * feature_index.n_rows and fits_broadcast(
        cells.select(*key)
    ):
        rows = rows.join(F.broadcast(cells.select(*key)), key, "left_semi")
    if units.extent("_most_rows").most > MAX_ROWS_PER_CELL:
        rows = _preaggregate_skewed_cells(
            rows, cells.filter(F.col("_n_rows") > MAX_ROWS_PER_CELL).select(*key)
        )
    cell_counts = feature_index.gathered(rows, key).join(cells, key)
    if keep_empty:
        cell_counts = cell_counts.unionByName(cells, allowMissingColumns=True)

    sample_key = tuple(name for name in key if name != unit)
    block_idx = F.floor((F.col("_position") - F.col("_first")) / block_cells)
    block_cols = {
        "_block": block_idx,
        "_start": F.col("_first") + block_idx * block_cells,
        "_draw": sampling_hash(sample_key),
    }
    packed_df = checkpoint(
        _build_packed_blocks(
            units.attach(cell_counts).withColumns(block_cols),
            feature_index.names,
            placement,
            carry,
        )
    )

    cells = cells.withColumn("cell_id", F.col("_id")).drop(
        "_id", "_n_rows", "_position"
    )
    return CellBlocks(
        cells,
        units,
        packed_df,
        sample_key,
        dataset.default_assay,
        block_cells,
        placement.n_tasks,
    )


def _index_cells(
    dataset: Dataset, unit: str | None, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the materialized metadata with each cell's ``unit``, ``n_count``, number of count rows, position and id."""
    key = list(dataset.cell_key)
    totals = dataset.count_rows.groupBy(*key).agg(
        F.sum("umis").alias("n_count"), F.count("*").alias("_n_rows")
    )
    cells = (
        dataset.cells.drop("n_count")
        .join(totals, key, "left")
        .fillna(0, ["n_count", "_n_rows"])
    )
    cells = cells.withColumn(
        "unit", F.col(unit).cast("bigint") if unit else long_zero()
    )
    cells = with_row_number(cells, ["unit", *order_by, *key], "_position")
    return cells.withColumn(
        "_id", F.col("cell_id" if key == ["cell_id"] else "_position")
    )


def _compute_unit_sizes(indexed_cells: DataFrame, is_included: Column) -> Lookup:
    sizes = indexed_cells.groupBy("unit").agg(
        F.count("*").alias("unit_listed"),
        F.count_if(is_included).alias("unit_cells"),
        F.sum("n_count").alias("unit_depth"),
        F.min("_position").alias("_first"),
        F.max("_n_rows").alias("_most_rows"),
        F.sum("_n_rows").alias("_own_rows"),
    )
    return Lookup(sizes, ["unit"])


def _balanced_placement(sizes: Extent, block_cells: int, n_slots: int) -> TaskPlacement:
    """Assign each task a contiguous range of blocks, balanced by cell count."""
    # With more than `max_useful_tasks` tasks, some would receive no block.
    max_useful_tasks = math.ceil(sizes.total / max(1, min(sizes.least, block_cells)))
    n_tasks = max(
        1, min(n_slots, max_useful_tasks), math.ceil(sizes.total / TASK_CELLS)
    )
    return TaskPlacement(
        n_tasks, F.floor(F.col("_start") / max(sizes.total, 1) * n_tasks).cast("int")
    )


def _preaggregate_skewed_cells(rows: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    """Sum the duplicate counts of `skewed_cells` across partitions to bound the number of rows a block receives."""
    flagged_df = Lookup(
        skewed_cells.withColumn("_crowded", F.lit(True)), skewed_cells.columns
    ).attach(rows, "left")
    aggregated_df = sum_duplicate_counts(
        flagged_df.filter("_crowded"), rows.drop("umis").columns
    )
    return (
        flagged_df.filter("_crowded IS NULL")
        .drop("_crowded")
        .unionByName(aggregated_df)
    )


def _build_packed_blocks(
    members: DataFrame, names: pa.Array, placement: TaskPlacement, carry: Sequence[str]
) -> DataFrame:
    passthrough_types = {
        name: "string" if get_type_ddl(members, name) == "string" else "double"
        for name in carry
    }
    fields = [
        "unit bigint, block bigint, unit_cells bigint",
        "cell_ids array<bigint>, depths array<double>, draws array<bigint>",
        *(f"{name} array<{dtype}>" for name, dtype in passthrough_types.items()),
        f"features array<{from_arrow_type(names.type).simpleString()}>",
        f"{ARRAYS} binary",
    ]
    passthrough_cols = (
        F.col(name).cast(dtype) for name, dtype in passthrough_types.items()
    )
    internal_cols = (
        F.col(f"_{name}").alias(name)
        for name in ("block", "id", "draw", "small", "large")
    )
    members = members.select(
        "_start", "unit", "unit_cells", "n_count", *internal_cols, *passthrough_cols
    )
    kernel = partial(_pack_block, names=names, carry=carry)
    blocks = map_groups(members, ["_start"], kernel, ", ".join(fields), placement)
    return blocks.withColumn("task", placement.task).drop("_start")


def _pack_block(
    members: Columns, names: pa.Array, carry: Sequence[str]
) -> KernelOutput:
    """Sum a block's remaining duplicate (cell, feature) entries and store the counts in CSC layout."""
    triplets = (
        (counts.keys[counts.key_no], counts.row, counts.value)
        for counts in (members.small, members.large)
    )
    feature_idx, member_idx, umis = map(np.concatenate, zip(*triplets))
    cell_ids, first_idx, cell_idx = np.unique(
        members.id, return_index=True, return_inverse=True
    )
    pair_keys, pair_idx = np.unique(
        feature_idx.astype(np.int64) * len(cell_ids) + cell_idx[member_idx],
        return_inverse=True,
    )
    columns, rows = np.divmod(pair_keys, len(cell_ids))
    starts = np.flatnonzero(np.diff(columns, prepend=-1))
    yield {
        "unit": members.unit[0],
        "block": members.block[0],
        "unit_cells": members.unit_cells[0],
        "cell_ids": [cell_ids],
        "depths": [members.n_count[first_idx].astype(float)],
        "draws": [members.draw[first_idx]],
        **{name: [getattr(members, name)[first_idx]] for name in carry},
        "features": to_single_row_list_array(names.take(columns[starts])),
        ARRAYS: packed(
            starts=np.append(starts, len(rows)).astype(np.int32),
            rows=rows.astype(np.min_scalar_type(len(cell_ids))),
            umis=np.bincount(pair_idx, umis).astype(float),
        ),
    }


def to_long_columns(
    block: Columns,
    rows: np.ndarray,
    features: pa.Array,
    umis: np.ndarray,
    carried: Sequence[str],
) -> dict:
    """Build long-format columns for the counts of the cells at indices `rows` in a block."""
    return {
        "cell_id": block.cell_ids[rows],
        "n_count": block.depths.astype(np.int64)[rows],
        "feature": features,
        "umis": umis.astype(np.int64),
        **{name: pa.array(getattr(block, name)).take(rows) for name in carried},
    }
