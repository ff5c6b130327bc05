"""Per-cell quality control (QC) metrics and filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytoweave.dataset import Dataset
from cytoweave.functions.columns import sum_columns, get_type_ddl
from cytoweave.functions.expression import gene_symbol_matches
from cytoweave.functions.statistics import bitmap_page, count_distinct_in_page
from cytoweave.operators.counts import materialize_bucketed_counts
from cytoweave.operators.subset import filter_cells, subset_cells, subset_features
from cytoweave.runtime import Lookup, materialize

QC_METRICS = ("n_count", "n_feature", "percent_mt")
KEPT = "kept"


@dataclass(frozen=True)
class QualityLimits:
    """Exclusive QC thresholds for filtering out empty droplets, multiplets and dying cells."""

    min_features: int = 200
    max_features: int = 2500
    max_percent_mt: float = 5.0

    def verdict(self) -> Column:
        """Return the cell's QC status: ``kept``, or the label of the first check it fails."""
        return (
            F.when(F.col("n_feature") <= self.min_features, "too_few")
            .when(F.col("n_feature") >= self.max_features, "too_many")
            .when(F.col("percent_mt") >= self.max_percent_mt, "high_mt")
            .otherwise(KEPT)
        )

    def passes(self) -> Column:
        return self.verdict() == KEPT


def sum_umis_where(condition: Column) -> Column:
    """Return an aggregate expression that sums ``umis`` over the rows matching `condition`."""
    return F.sum(F.when(condition, F.col("umis")).otherwise(0))


def with_depth(dataset: Dataset) -> Dataset:
    """Add ``n_count``, the total UMI count per cell."""
    totals = dataset.count_rows.groupBy(*dataset.cell_key).agg(
        F.sum("umis").alias("n_count")
    )
    cells = dataset.cells.drop("n_count").join(totals, list(dataset.cell_key), "left")
    return dataset.with_cells(cells.fillna(0, ["n_count"]))


def with_cell_totals(dataset: Dataset, **feature_sets: Column) -> Dataset:
    """Add ``n_count`` and ``n_feature`` (number of detected features), both 0 for cells without counts.

    Each keyword argument is a predicate on the feature table. It adds a column of the same name with the percentage
    of the cell's UMIs in the matching features, or null for cells without counts.
    """
    cell_key = list(dataset.cell_key)
    feature_key = dataset.feature_key
    use_bitmaps = (
        dataset.assay().unsummed is not None
        and get_type_ddl(dataset.counts, feature_key) == "bigint"
    )
    counts = dataset.count_rows if use_bitmaps else dataset.counts
    if feature_sets:
        flags = [condition.alias(name) for name, condition in feature_sets.items()]
        counts = Lookup(
            dataset.features.select(feature_key, *flags), [feature_key]
        ).attach(counts)

    sums = [
        F.sum("umis").alias("n_count"),
        *(sum_umis_where(F.col(name)).alias(name) for name in feature_sets),
    ]
    if use_bitmaps:
        # Bitmaps deduplicate repeated features, so each cell shuffles a few rows instead of one per feature.
        feature_id = F.col(feature_key)
        page_totals = counts.groupBy(*cell_key, bitmap_page(feature_id)).agg(
            count_distinct_in_page(feature_id).alias("n_feature"), *sums
        )
        totals = page_totals.groupBy(*cell_key).agg(
            *sum_columns("n_count", "n_feature", *feature_sets)
        )
    else:
        totals = counts.groupBy(*cell_key).agg(F.count("*").alias("n_feature"), *sums)

    percentages = (
        (100.0 * F.col(name) / F.col("n_count")).alias(name) for name in feature_sets
    )
    totals = totals.select(*cell_key, "n_count", "n_feature", *percentages)
    cells = dataset.cells.drop("n_count", "n_feature", *feature_sets).join(
        totals, cell_key, "left"
    )
    return dataset.with_cells(cells.fillna(0, ["n_count", "n_feature"]))


def with_quality_metrics(dataset: Dataset, symbol_col: str = "symbol") -> Dataset:
    """Add ``n_count``, ``n_feature`` and ``percent_mt``, the percentage of mitochondrial UMIs."""
    return with_cell_totals(dataset, percent_mt=gene_symbol_matches(F.col(symbol_col)))


def filter_min_support(
    dataset: Dataset, min_features: int = 200, min_cells: int = 3
) -> Dataset:
    """Keep cells with at least `min_features` detected features, then features detected in at least `min_cells` of them.

    Each filter runs once, so a retained cell may end up below `min_features`. A threshold of 0 disables its filter.
    The raw rows are scanned once and materialized as counts bucketed by cell.
    """
    dataset = materialize_bucketed_counts(dataset)
    if min_features > 0:
        packed = dataset.with_cells(
            dataset.cells.select(*dataset.cell_key, F.struct("*").alias("row"))
        )
        passing_cells = with_cell_totals(packed).cells.filter(
            F.col("n_feature") >= min_features
        )
        cells = materialize(passing_cells.select("row.*"))
        # Use a shuffled hash join: a sort-merge join would sort and spill all counts on every read.
        dataset = subset_cells(dataset, cells.hint("shuffle_hash")).with_cells(cells)
    if min_cells > 0:
        passing_features = (
            dataset.counts.groupBy(dataset.feature_key)
            .count()
            .filter(F.col("count") >= min_cells)
        )
        dataset = subset_features(dataset, passing_features)
    return dataset


def filter_quality(
    dataset: Dataset, limits: QualityLimits = QualityLimits()
) -> Dataset:
    """Keep cells whose metrics from `with_quality_metrics` are within `limits`. The feature list is unchanged."""
    return filter_cells(dataset, limits.passes())


def materialize_cells(dataset: Dataset) -> Dataset:
    """Materialize the cell metadata to avoid recomputing it in steps that read it several times."""
    return dataset.with_cells(materialize(dataset.cells))
