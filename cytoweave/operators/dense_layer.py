"""Dense layers, computed lazily one block at a time.

Scaled values and residuals are non-zero even where the count is zero, so materializing them would take many times
more storage. A `DenseLayer` keeps the sparse counts, packed into blocks, and a small model per feature. Each pass
densifies one block at a time inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, KernelOutput, map_rows
from cytoweave.operators.blocks import CellBlocks
from cytoweave.runtime import checkpoint, fits_broadcast

FEATURE_BATCH_SIZE = 256
MAX_BROADCAST_MODEL_ROWS = 100_000

Formula = Callable[[np.ndarray, np.ndarray, Columns], np.ndarray]


def to_dense_counts(block: Columns, slots: np.ndarray) -> np.ndarray:
    """Unpack a block into a cells-by-features count matrix. `slots` index the block's features; -1 gives zeros."""
    lengths = np.where(slots >= 0, block.starts[slots + 1] - block.starts[slots], 0)
    entries = np.arange(lengths.sum()) + np.repeat(
        block.starts[slots] - (np.cumsum(lengths) - lengths), lengths
    )
    counts = np.zeros((len(block.cell_ids), len(slots)))
    counts[block.rows[entries], np.repeat(np.arange(len(slots)), lengths)] = block.umis[
        entries
    ]
    return counts


def pieces(
    block: Columns, formula: Formula, batch_size: int = FEATURE_BATCH_SIZE
) -> Iterator[tuple[Columns, np.ndarray]]:
    """Yield the model slice and dense values for each batch of `batch_size` features in a block."""
    slots = pd.Index(block.features).get_indexer(block.model.feature)
    for start in range(0, len(slots), batch_size):
        batch = slice(start, start + batch_size)
        model = Columns(
            **{name: column[batch] for name, column in vars(block.model).items()}
        )
        yield model, formula(to_dense_counts(block, slots[batch]), block.depths, model)


def densify_block(block: Columns, formula: Formula) -> np.ndarray:
    """Compute a block's dense values for all features of its model, in model order."""
    dense = np.empty((len(block.cell_ids), len(block.model.feature)))
    start = 0
    for _, values in pieces(block, formula):
        dense[:, start : start + values.shape[1]] = values
        start += values.shape[1]
    return dense


@dataclass(frozen=True)
class DenseLayer:
    """A cells-by-features matrix per unit, defined by the packed counts, a model and a formula.

    Attributes:
        model: one row of parameters per ``unit`` and ``feature``. It also defines the layer's feature set.
        formula: computes values from a block's dense counts, its cells' depths and the model's columns.
        model_rows: an upper bound on the model's row count, used to choose the join strategy.
    """

    blocks: CellBlocks
    model: DataFrame
    formula: Formula
    model_rows: int

    @classmethod
    def of(cls, blocks: CellBlocks, model: DataFrame, formula: Formula) -> DenseLayer:
        """Create a layer, checkpointing the model and counting its rows."""
        model = checkpoint(model)
        return cls(blocks, model, formula, model.count())

    def where(self, condition: Column) -> DenseLayer:
        """Filter the layer to the features whose model row satisfies `condition`."""
        return replace(self, model=self.model.filter(condition))

    def rows(self, *side_tables: DataFrame) -> DataFrame:
        """Join each packed block with its unit's ``model``, sorted by feature, and the materialized `side_tables`.

        A small model is broadcast. A large one is replicated once per task of its unit and joined on unit and task,
        so that a very large unit does not become a hot key.
        """
        parameters = [
            name for name in self.model.columns if name not in ("unit", "feature")
        ]
        sorted_model = F.sort_array(F.collect_list(F.struct("feature", *parameters)))
        tables = [
            self.model.groupBy("unit").agg(sorted_model.alias("model")),
            *side_tables,
        ]
        packed = self.blocks.packed
        has_arrays = any(dtype.startswith("array") for _, dtype in self.model.dtypes)
        wide_tables = [self.model, *side_tables] if has_arrays else side_tables
        if self.model_rows <= MAX_BROADCAST_MODEL_ROWS and all(
            map(fits_broadcast, wide_tables)
        ):
            return reduce(
                lambda acc, table: acc.join(F.broadcast(table), "unit"), tables, packed
            )
        joined = packed.repartition(self.blocks.n_tasks, "unit", "task")
        for table in tables:
            replicated = (
                self.blocks.tasks.attach(table)
                .withColumn("task", F.explode("tasks"))
                .drop("tasks")
            )
            joined = joined.join(replicated.hint("merge"), ["unit", "task"])
        return joined

    def map_blocks(
        self,
        kernel: Callable[[Columns, np.ndarray], KernelOutput],
        schema: str,
        *side_tables: DataFrame,
    ) -> DataFrame:
        """Apply `kernel` to each block from `rows` and its dense values, adding ``unit`` to the output."""
        formula = self.formula

        def apply_kernel(blocks: Iterator[Columns]) -> KernelOutput:
            for block in blocks:
                yield from (
                    {"unit": block.unit, **output}
                    for output in kernel(block, densify_block(block, formula))
                )

        return map_rows(self.rows(*side_tables), apply_kernel, f"unit bigint, {schema}")

    def map_pieces(
        self,
        kernel: Callable[[Columns, Columns, np.ndarray], dict],
        schema: str,
        batch_size: int = FEATURE_BATCH_SIZE,
    ) -> DataFrame:
        """Like `map_blocks`, but for per-feature operations; `kernel` receives one batch of features at a time."""
        formula = self.formula

        def apply_kernel(blocks: Iterator[Columns]) -> KernelOutput:
            for block in blocks:
                yield from (
                    {"unit": block.unit, **kernel(block, *batch)}
                    for batch in pieces(block, formula, batch_size)
                )

        return map_rows(self.rows(), apply_kernel, f"unit bigint, {schema}")
