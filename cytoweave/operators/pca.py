"""Exact PCA of a dense layer, for any number of units of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.arrow import Columns, KernelOutput, stream_groups, map_rows, to_batch
from cytoweave.functions.vectors import array_sum
from cytoweave.operators.dense_layer import DenseLayer, Formula, densify_block, pieces
from cytoweave.operators.eigen import solve_eigenpairs_iteratively, leading_eigenpairs
from cytoweave.operators.ordering import top_n_per_group
from cytoweave.runtime import Lookup, checkpoint, collect_bounded, materialize

SMALL_UNIT_CELLS = 2048
MAX_CELLS_PER_TASK = 16_384
CELLS_PER_GRAM = 65_536
GRAM_STRIP_ROWS = 256
MAX_DIRECT_PARTIALS = 16
EIGENVALUE_TOLERANCE = 1e-9

_SCORES_SCHEMA = "cell_id bigint, vec array<double>"


@dataclass(frozen=True)
class Components:
    """A fitted PCA model, stored as one row per unit with its features, loadings and eigenvalues."""

    fitted: DataFrame

    @property
    def loadings(self) -> DataFrame:
        """One row per ``unit`` and ``feature``, where ``loading`` is an array with one entry per component."""
        feature_loadings = F.arrays_zip(
            F.col("features").alias("feature"), F.col("loadings").alias("loading")
        )
        return self.fitted.select("unit", F.inline(feature_loadings))

    @property
    def spread(self) -> DataFrame:
        """Explained variance per unit and ``dim``: ``stdev``, ``variance_share`` and ``cumulative_share``.

        Both shares are fractions of the total sum of squares.
        """
        exploded = self.fitted.select(
            "*", F.posexplode("eigenvalues").alias("at", "eigenvalue")
        )
        cumulative_sum = array_sum(F.slice("eigenvalues", 1, F.col("at") + 1))
        return exploded.select(
            "unit",
            (F.col("at") + 1).alias("dim"),
            F.sqrt(F.try_divide("eigenvalue", F.col("n_cells") - 1)).alias("stdev"),
            (F.col("eigenvalue") / F.col("squares")).alias("variance_share"),
            F.least(cumulative_sum / F.col("squares"), F.lit(1.0)).alias(
                "cumulative_share"
            ),
        )


def fit_components(
    layer: DenseLayer, n_components: int, tolerance: float = 1e-12
) -> Components:
    """Compute the leading eigenvectors of Z'Z per unit, where Z is the unit's matrix without further centering.

    Components with a negligible eigenvalue are dropped. Signs are chosen so that each component's largest-magnitude
    loading is positive.

    Small units are solved in a single task. With many units, so is any unit that fits within one task's share of the
    cells, because its sparse counts are cheaper to shuffle than its partial Gram matrices. For larger units, each task
    accumulates Z'Z over its own blocks and only the features-by-features total is decomposed. Each of these tasks
    shuffles a full partial matrix, so there is one task per core, or per `CELLS_PER_GRAM` cells, regardless of how
    finely the blocks are partitioned.
    """
    rows = layer.rows()
    unit_sizes = layer.blocks.sizes
    solve = partial(leading_eigenpairs, count=n_components, tolerance=tolerance)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        layer.blocks.n_tasks, max(n_cores, math.ceil(unit_sizes.total / CELLS_PER_GRAM))
    )
    size_threshold = max(
        SMALL_UNIT_CELLS, min(unit_sizes.total // n_tasks, MAX_CELLS_PER_TASK)
    )
    is_small = F.col("unit_cells") <= size_threshold
    fits = []
    if unit_sizes.least <= size_threshold:
        kernel = partial(_fit_in_single_task, formula=layer.formula, solve=solve)
        fits.append(
            stream_groups(
                rows.filter(is_small), ["unit"], kernel, _build_fit_schema(layer)
            )
        )
    if unit_sizes.most > size_threshold:
        fits.append(_fit_by_gram(layer, rows.filter(~is_small), n_tasks, solve))
    return Components(checkpoint(reduce(DataFrame.unionByName, fits)))


def fit_joint_components(
    layer: DenseLayer, features: Sequence, n_components: int, tolerance: float = 1e-12
) -> Components:
    """Fit one PCA on the cells of all units and return it as unit 0. Features missing from a unit's model count as 0.

    The union of features across units may be the entire gene list, so Z'Z is never materialized. Instead, each pass
    over the blocks multiplies it by a few dozen vectors, computed as Z'(ZV).
    """
    spark = layer.model.sparkSession
    feature_index = pd.Index(features)
    features_df = spark.createDataFrame(
        [(feature,) for feature in features], f"feature {layer.blocks.feature_type}"
    )
    rows = checkpoint(
        replace(
            layer, model=Lookup(features_df, ["feature"]).attach(layer.model)
        ).rows()
    )
    product = _GramProduct(rows, layer.formula, feature_index)
    schema = StructType.fromDDL(f"unit bigint, {_build_fit_schema(layer)}")
    if feature_index.empty:
        return Components(spark.createDataFrame([], schema))
    eigenvalues, eigenvectors = solve_eigenpairs_iteratively(
        product, len(feature_index), n_components, tolerance
    )
    fit_row = {
        "unit": 0,
        **_build_components_row(
            feature_index.to_numpy(),
            eigenvalues,
            eigenvectors,
            product.squares,
            product.n_cells,
        ),
    }
    fitted = spark.createDataFrame(
        pa.Table.from_batches([to_batch(fit_row, to_arrow_schema(schema))]), schema
    )
    return Components(checkpoint(fitted))


@dataclass
class _GramProduct:
    """Linear operator that computes Z'ZV over the features in `names` and records Z's sum of squares and cell count."""

    rows: DataFrame
    formula: Formula
    names: pd.Index
    squares: float = 0.0
    n_cells: int = 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        broadcast_vectors = self.rows.sparkSession.sparkContext.broadcast(
            (self.names, vectors)
        )
        formula = self.formula

        def multiply_blocks(blocks: Iterator[Columns]) -> KernelOutput:
            feature_index, local_vectors = broadcast_vectors.value
            product = np.zeros(local_vectors.shape)
            squares = 0.0
            n_cells = 0
            for block in blocks:
                values = densify_block(block, formula)
                positions = feature_index.get_indexer(block.model.feature)
                product[positions] += values.T @ (values @ local_vectors[positions])
                squares = squares + np.vdot(values, values)
                n_cells = n_cells + len(values)
            for strip_index, start in enumerate(
                range(0, len(feature_index) if n_cells else 0, GRAM_STRIP_ROWS)
            ):
                yield {
                    "strip": strip_index,
                    "sums": [
                        np.append(
                            [squares, n_cells], product[start : start + GRAM_STRIP_ROWS]
                        )
                    ],
                }

        def sum_partials(parts: Iterator[Columns]) -> KernelOutput:
            yield {"sums": [sum(part.sums for part in parts)]}

        strips = stream_groups(
            map_rows(self.rows, multiply_blocks, "strip int, sums binary"),
            ["strip"],
            sum_partials,
            "sums binary",
        )
        totals = [np.frombuffer(sums) for _, sums in sorted(strips.collect())]
        broadcast_vectors.destroy()
        self.squares, self.n_cells = totals[0][0], int(totals[0][1])
        return np.concatenate([total[2:] for total in totals]).reshape(vectors.shape)


def compute_component_scores(
    layer: DenseLayer, loadings: DataFrame | Components
) -> DataFrame:
    """Project each cell onto the components, returning ``unit``, ``cell_id`` and ``vec``.

    `loadings` is keyed by ``unit`` and ``feature``, or by ``feature`` alone to project all units into a shared space.
    Features missing from a unit's model contribute nothing, and a unit with no matching features produces no rows.
    `Components` fitted on this same layer can be passed directly, which shuffles far less data.
    """
    if isinstance(loadings, Components):
        return _project_per_unit(layer, loadings)
    if "unit" not in loadings.columns:
        return _project_to_shared_space(layer, loadings)

    def project(block: Columns, values: np.ndarray) -> KernelOutput:
        yield {"cell_id": block.cell_ids, "vec": values @ block.model.loading}

    return replace(
        layer, model=layer.model.join(loadings, ["unit", "feature"])
    ).map_blocks(project, _SCORES_SCHEMA)


def _project_per_unit(layer: DenseLayer, components: Components) -> DataFrame:
    """Project each unit onto its own loadings, joined as a single row since they are already in model order."""

    def project(block: Columns, values: np.ndarray) -> KernelOutput:
        yield {
            "cell_id": block.cell_ids,
            "vec": values @ block.loadings.reshape(values.shape[1], -1),
        }

    return layer.map_blocks(
        project,
        _SCORES_SCHEMA,
        components.fitted.select("unit", F.flatten("loadings").alias("loadings")),
    )


def _project_to_shared_space(layer: DenseLayer, loadings: DataFrame) -> DataFrame:
    """Project all units onto shared loadings, which are broadcast once rather than copied into each unit's model."""
    rows = collect_bounded(loadings.select("feature", "loading"), "genes")
    indexed_loadings = pd.Index([row.feature for row in rows]), np.array(
        [row.loading for row in rows]
    )
    broadcast_loadings = loadings.sparkSession.sparkContext.broadcast(indexed_loadings)

    def project(block: Columns, values: np.ndarray) -> KernelOutput:
        feature_index, loading_matrix = broadcast_loadings.value
        yield {
            "cell_id": block.cell_ids,
            "vec": values
            @ loading_matrix[feature_index.get_indexer(block.model.feature)],
        }

    model = layer.model.join(
        F.broadcast(loadings.select("feature")), "feature", "left_semi"
    )
    return replace(layer, model=model).map_blocks(project, _SCORES_SCHEMA)


def embed_all_cells(
    layer: DenseLayer, loadings: DataFrame | Components, n_dims: int
) -> DataFrame:
    """Materialize `compute_component_scores` for every cell, truncated or zero-padded to exactly `n_dims` values."""
    scores = compute_component_scores(layer, loadings).drop("unit")
    zeros = F.array_repeat(F.lit(0.0), n_dims)
    padded = F.slice(F.concat(F.coalesce("vec", zeros), zeros), 1, n_dims)
    cells = layer.blocks.cells.select("unit", "cell_id")
    return materialize(
        cells.join(scores, "cell_id", "left").select(
            "unit", "cell_id", padded.alias("vec")
        )
    )


def explode_dims(
    df: DataFrame, vector_col: str, name: str, n_dims: int | None = None
) -> DataFrame:
    """Explode an array column, or its first `n_dims` elements, into a 1-based ``dim`` and a value column `name`."""
    elements = F.col(vector_col) if n_dims is None else F.slice(vector_col, 1, n_dims)
    exploded = df.select("*", F.posexplode(elements).alias("dim", name)).drop(
        vector_col
    )
    return exploded.withColumn("dim", F.col("dim") + 1)


def get_top_loadings(
    loadings: DataFrame, n_dims: int, n_features: int, balanced: bool = True
) -> DataFrame:
    """Return the top features by absolute loading for each leading component.

    ``side`` is ``positive`` or ``negative``. With `balanced`, each side is ranked separately and gets its own
    `n_features`. Otherwise both sides are ranked together.
    """
    exploded = explode_dims(
        loadings.withColumnRenamed("loading", "all"), "all", "loading", n_dims
    ).filter(F.col("loading") != 0)
    with_side = exploded.withColumn(
        "side", F.when(F.col("loading") > 0, "positive").otherwise("negative")
    )
    group_cols = ["unit", "dim", "side"] if balanced else ["unit", "dim"]
    return top_n_per_group(
        with_side,
        group_cols,
        [F.round(F.abs("loading"), 9).desc(), "feature"],
        n_features,
    )


def get_extreme_cells(scores: DataFrame, n_dims: int, n_per_side: int) -> DataFrame:
    """Return the cells on the ``high`` and ``low`` ``side`` of each leading component, ranked most extreme first."""
    with_side = explode_dims(scores, "vec", "score", n_dims).withColumn(
        "side", F.explode(F.lit(["high", "low"]))
    )
    sort_key = F.round("score", 6) * F.when(F.col("side") == "high", 1).otherwise(-1)
    return top_n_per_group(
        with_side, ["unit", "dim", "side"], [sort_key.desc(), "cell_id"], n_per_side
    )


def _build_fit_schema(layer: DenseLayer) -> str:
    return (
        f"features array<{layer.blocks.feature_type}>, loadings array<array<double>>, eigenvalues array<double>, "
        "squares double, n_cells bigint"
    )


def _fit_in_single_task(
    blocks: Iterator[Columns], formula: Formula, solve: Callable
) -> KernelOutput:
    """Fit one unit, holding only its sparse counts, one Gram matrix and one small dense batch in memory at a time."""
    blocks = sorted(blocks, key=attrgetter("block"))
    features = blocks[0].model.feature
    n_cells = blocks[0].unit_cells
    if n_cells < len(features):
        # With fewer cells than features, ZZ' is smaller than Z'Z and has the same nonzero eigenvalues.
        gram = _compute_gram(_iter_feature_batches(blocks, formula), n_cells)
        eigenvalues, left_vectors = solve(gram)
        eigenvectors = np.vstack(
            [values @ left_vectors for values in _iter_feature_batches(blocks, formula)]
        )
    else:
        gram = _compute_gram(
            (densify_block(block, formula) for block in blocks), len(features)
        )
        eigenvalues, eigenvectors = solve(gram)
    yield _build_components_row(
        features, eigenvalues, eigenvectors, np.trace(gram), n_cells
    )


def _iter_feature_batches(
    blocks: Sequence[Columns], formula: Formula
) -> Iterator[np.ndarray]:
    """Yield one unit's transposed matrix Z' in small batches of features."""
    for parts in zip(*(pieces(block, formula) for block in blocks)):
        yield np.vstack([values for _, values in parts]).T


def _compute_gram(parts: Iterator[np.ndarray], size: int) -> np.ndarray:
    """Sum P'P over `parts` with `size` columns each, accumulating the upper triangle in place, strip by strip."""
    gram = np.zeros((size, size))
    strips = [
        slice(start, start + GRAM_STRIP_ROWS)
        for start in range(0, size, GRAM_STRIP_ROWS)
    ]
    for values in parts:
        for strip in strips:
            gram[strip, strip.start :] += values[:, strip].T @ values[:, strip.start :]
        del values
    for strip in strips:
        gram[strip.stop :, strip] = gram[strip, strip.stop :].T
    return gram


def _fit_by_gram(
    layer: DenseLayer, rows: DataFrame, n_tasks: int, solve: Callable
) -> DataFrame:
    """Fit large units by summing upper-triangle strips of Z'Z per task, then by tree aggregation, then per unit."""
    blocks = layer.blocks
    strip_schema = f"sums binary, n_cells bigint, features array<{blocks.feature_type}>"
    kernel = partial(_compute_partial_grams, formula=layer.formula)
    sorted_rows = rows.coalesce(n_tasks).sortWithinPartitions("unit", "block")
    strips = map_rows(
        sorted_rows, kernel, f"unit bigint, strip int, {strip_schema}"
    ).withColumn("task", F.spark_partition_id())

    n_partials = (
        blocks.most_blocks if blocks.most_blocks <= MAX_DIRECT_PARTIALS else n_tasks
    )
    while n_partials > MAX_DIRECT_PARTIALS:
        rekeyed = strips.withColumn(
            "task", F.floor(F.col("task") / MAX_DIRECT_PARTIALS)
        )
        strips = stream_groups(
            rekeyed, ["unit", "task", "strip"], _sum_strips, strip_schema
        )
        n_partials = math.ceil(n_partials / MAX_DIRECT_PARTIALS)
    return stream_groups(
        strips, ["unit"], partial(_fit_gram, solve=solve), _build_fit_schema(layer)
    )


def _compute_partial_grams(blocks: Iterator[Columns], formula: Formula) -> KernelOutput:
    for unit, unit_blocks in groupby(blocks, attrgetter("unit")):
        strips, n_cells = {}, 0
        for block in unit_blocks:
            features = block.model.feature
            values = densify_block(block, formula)
            n_cells += len(values)
            for start in range(0, len(features), GRAM_STRIP_ROWS):
                strips[start] = (
                    strips.get(start, 0)
                    + values[:, start : start + GRAM_STRIP_ROWS].T @ values[:, start:]
                )
        for start, sums in strips.items():
            yield {
                "unit": unit,
                "strip": start // GRAM_STRIP_ROWS,
                "sums": [sums],
                "n_cells": n_cells,
                "features": [features[start : start + GRAM_STRIP_ROWS]],
            }


def _sum_strips(parts: Iterator[Columns]) -> KernelOutput:
    sums, n_cells, features = 0, 0, None
    for part in parts:
        sums = sums + part.sums
        n_cells = n_cells + part.n_cells
        features = part.features
    yield {"sums": [sums], "n_cells": n_cells, "features": [features]}


def _fit_gram(parts: Iterator[Columns], solve: Callable) -> KernelOutput:
    strip_sums, strip_features, n_cells = {}, {}, 0
    for part in parts:
        strip_sums[part.strip], strip_features[part.strip] = (
            strip_sums.get(part.strip, 0) + part.sums,
            part.features,
        )
        n_cells += part.n_cells if part.strip == 0 else 0
    features = np.concatenate(
        [strip_features[strip_index] for strip_index in sorted(strip_features)]
    )
    gram = np.empty((len(features), len(features)))
    for strip_index, flat_strip in strip_sums.items():
        start = strip_index * GRAM_STRIP_ROWS
        strip = flat_strip.reshape(len(strip_features[strip_index]), -1)
        (
            gram[start : start + len(strip), start:],
            gram[start:, start : start + len(strip)],
        ) = (strip, strip.T)
    yield _build_components_row(features, *solve(gram), np.trace(gram), n_cells)


def _build_components_row(
    features: np.ndarray,
    eigenvalues: np.ndarray,
    eigenvectors: np.ndarray,
    squares: float,
    n_cells: int,
) -> dict:
    """Drop negligible components, normalize the rest to unit length and make their signs deterministic."""
    keep_mask = eigenvalues > max(
        EIGENVALUE_TOLERANCE * eigenvalues[0], EIGENVALUE_TOLERANCE**2
    )
    loadings = eigenvectors[:, keep_mask] / np.linalg.norm(
        eigenvectors[:, keep_mask], axis=0
    )
    max_abs_rows = np.abs(loadings).round(12).argmax(axis=0)
    loadings *= np.sign(loadings[max_abs_rows, np.arange(loadings.shape[1])])
    return {
        "features": [features],
        "loadings": [list(np.ascontiguousarray(loadings))],
        "eigenvalues": [eigenvalues[keep_mask]],
        "squares": squares,
        "n_cells": n_cells,
    }
