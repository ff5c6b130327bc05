"""Build a clean sparse matrix from raw count rows and report the rejected rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import COUNTS, Assay, Dataset
from cytoweave.operators.cell_rows import FeatureIndex
from cytoweave.runtime import Lookup, materialize, materialize_bucketed, task_count

STATUS_OK = "ok"
SUMMED_CELLS = 4096


def filter_valid_counts(
    rows: DataFrame, feature_key: str, features: DataFrame | None = None
) -> DataFrame:
    """Keep rows with positive ``umis`` and a non-null feature, which must be in `features` if provided.

    Cells are not validated here. The cell list is too large to broadcast, so rows are aggregated before that join;
    otherwise a cell with many duplicate rows would skew a single task.
    """
    rows = rows.filter((F.col("umis") > 0) & F.col(feature_key).isNotNull())
    return (
        rows
        if features is None
        else Lookup(features.select(feature_key), [feature_key]).attach(rows)
    )


def filter_to_listed_cells(
    rows: DataFrame, cells: DataFrame, cell_key: Sequence[str] = ("cell_id",)
) -> DataFrame:
    """Keep the rows whose cell is in `cells`."""
    return rows.join(cells.select(*cell_key), list(cell_key), "left_semi")


def sum_duplicate_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, summing the ``umis`` of duplicate rows."""
    return rows.groupBy(*keys).agg(F.sum("umis").alias("umis"))


def build_dataset(
    cells: DataFrame,
    rows: DataFrame,
    cell_key: Sequence[str] = ("cell_id",),
    feature_key: str = "feature",
    features: DataFrame | None = None,
    assay: str = "rna",
) -> Dataset:
    """Build a dataset from a cell list and raw count rows. `features` defaults to the detected features."""
    valid_rows = filter_valid_counts(rows, feature_key, features).select(
        *cell_key, feature_key, "umis"
    )
    counts = filter_to_listed_cells(
        sum_duplicate_counts(valid_rows, [*cell_key, feature_key]), cells, cell_key
    )
    return Dataset(cells, tuple(cell_key)).with_assay(
        assay, Assay(feature_key, {COUNTS: counts}, features, valid_rows)
    )


def materialize_counts(dataset: Dataset) -> Dataset:
    """Materialize the count layer so that downstream steps can reuse it without recomputation."""
    return dataset.with_layer(COUNTS, materialize(dataset.counts))


def materialize_bucketed_counts(dataset: Dataset) -> Dataset:
    """Like `materialize_counts`, but bucketed by cell so per-cell aggregations and joins don't shuffle the counts.

    Raw rows are packed by cell for the shuffle and summed in the write tasks, about `SUMMED_CELLS` cells per task.
    """
    cell_key = list(dataset.cell_key)
    feature_key = dataset.feature_key
    if dataset.assay().unsummed is None or {*dataset.counts.columns} != {
        *cell_key,
        feature_key,
        "umis",
    }:
        return dataset.with_layer(
            COUNTS, materialize_bucketed(dataset.counts, cell_key)
        )
    index = FeatureIndex.of(dataset)
    n_buckets = task_count(dataset.cells.sparkSession)
    n_tasks = n_buckets * max(
        1, math.ceil(dataset.cells.count() / SUMMED_CELLS / n_buckets)
    )
    cells = filter_to_listed_cells(
        index.gathered(dataset.count_rows, cell_key), dataset.cells, cell_key
    ).repartition(n_tasks, *cell_key)
    counts = index.named(
        sum_duplicate_counts(index.spread(cells), [*cell_key, "_number"])
    ).select(*dataset.counts.columns)
    return dataset.with_layer(
        COUNTS, materialize_bucketed(counts, cell_key, is_hashed=True)
    )


class CountRowValidator:
    """Label each raw count row as valid (``ok``) or with the first validation rule it fails.

    To avoid shuffling the rows for a join with the cell list, the few unknown cells are identified first.
    """

    def __init__(
        self,
        rows: DataFrame,
        cells: DataFrame,
        cell_key: Sequence[str],
        feature_key: str,
        features: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._cell_key = list(cell_key)
        self._feature_key = feature_key
        unknown_cells = (
            rows.select(*cell_key).distinct().join(cells, self._cell_key, "left_anti")
        )
        self._strangers = Lookup(
            unknown_cells.withColumn("_stranger", F.lit(True)),
            cell_key,
            expect_large=True,
        )
        self._genes = None
        if features is not None:
            self._genes = Lookup(
                features.select(feature_key, F.lit(True).alias("_listed")),
                [feature_key],
            )

    def rejected_rows(self) -> DataFrame:
        """Return the invalid rows, with the rejection reason in ``verdict``."""
        return self._judged().filter(F.col("verdict") != STATUS_OK)

    def totals(self, group_col: str) -> DataFrame:
        """Count rows, distinct cell-feature pairs and UMIs per group and ``verdict``."""
        pairs = self._judged().groupBy(
            group_col, "verdict", *self._cell_key, self._feature_key
        )
        pairs = pairs.agg(F.count("*").alias("n_rows"), F.sum("umis").alias("umis"))
        return pairs.groupBy(group_col, "verdict").agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_pairs"),
            F.coalesce(F.sum("umis"), F.lit(0)).alias("total_umis"),
        )

    def _judged(self) -> DataFrame:
        flagged = self._strangers.attach(self._rows, "left")
        umis = F.col("umis")
        status = F.when(F.col("_stranger"), "unknown_cell")
        if self._genes is None:
            status = status.when(F.col(self._feature_key).isNull(), "null_feature")
        else:
            flagged = self._genes.attach(flagged, "left")
            status = status.when(F.col("_listed").isNull(), "unknown_gene")
        status = (
            status.when(umis.isNull(), "null_umis")
            .when(umis < 0, "negative_umis")
            .when(umis == 0, "zero_umis")
        )
        return flagged.select(
            *self._rows.columns, status.otherwise(STATUS_OK).alias("verdict")
        )


def compute_matrix_totals(
    counts: DataFrame, feature_key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_features``, ``n_entries`` and ``total_umis`` of a count layer, overall or per group."""
    feature_totals = counts.groupBy(*group_cols, feature_key).agg(
        F.count("*").alias("n"), F.sum("umis").alias("umis")
    )
    return feature_totals.groupBy(*group_cols).agg(
        F.count("*").alias("n_features"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_entries"),
        F.coalesce(F.sum("umis"), F.lit(0)).alias("total_umis"),
    )


def summarize_matrix(dataset: Dataset) -> DataFrame:
    """Return one row with the size and density of the default assay's count matrix."""
    n_cells = dataset.cells.agg(F.count("*")).scalar()
    totals = compute_matrix_totals(dataset.counts, dataset.feature_key).select(
        n_cells.alias("n_cells"), "*"
    )
    matrix_size = F.col("n_cells").cast("double") * F.col("n_features")
    return totals.withColumn("density", F.try_divide(F.col("n_entries"), matrix_size))


def summarize_assays(dataset: Dataset) -> DataFrame:
    """Return one row per assay with its default flag, layers, and cell, feature and variable feature counts."""
    summaries = []
    for name, assay in dataset.assays.items():
        is_variable = (
            F.col("is_variable")
            if "is_variable" in assay.features.columns
            else F.lit(False)
        )
        sizes = assay.features.agg(
            F.count("*").alias("n_features"),
            F.count_if(is_variable).alias("n_variable"),
        )
        summaries.append(
            sizes.select(
                F.lit(name).alias("assay"),
                F.lit(name == dataset.default_assay).alias("is_default"),
                F.lit(list(assay.layers)).alias("layers"),
                dataset.cells.agg(F.count("*")).scalar().alias("n_cells"),
                "*",
            )
        )
    return reduce(DataFrame.unionByName, summaries)
