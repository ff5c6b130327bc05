"""Subset a dataset by cells or features across all of its tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import COUNTS, Assay, Dataset
from cytoweave.runtime import Lookup


def subset_cells(dataset: Dataset, cells: DataFrame) -> Dataset:
    """Restrict the dataset to `cells`, a subset of its cell metadata.

    Features are unchanged. Graphs are dropped because they were built on the original set of cells.
    """
    keys = cells.select(*dataset.cell_key)

    def filter_table(table: DataFrame) -> DataFrame:
        return table.join(keys, list(dataset.cell_key), "left_semi")

    def filter_assay(assay: Assay) -> Assay:
        count_rows = (
            assay.layers.get(COUNTS) if assay.unsummed is None else assay.unsummed
        )
        return replace(
            assay.map_layers(filter_table),
            feature_list=assay.features,
            unsummed=count_rows,
        )

    return replace(
        dataset,
        cells=cells,
        assays={name: filter_assay(assay) for name, assay in dataset.assays.items()},
        cell_tables={
            name: filter_table(table) for name, table in dataset.cell_tables.items()
        },
        graphs={},
    )


def filter_cells(dataset: Dataset, condition: Column) -> Dataset:
    """Keep the cells whose metadata matches `condition`."""
    return subset_cells(dataset, dataset.cells.filter(condition))


def drop_cells(dataset: Dataset, condition: Column) -> Dataset:
    """Drop the cells that match `condition`, keeping those where it is null. The complement of `filter_cells`."""
    return filter_cells(dataset, ~F.coalesce(condition, F.lit(False)))


def filter_identities(
    dataset: Dataset, identities: Sequence, column: str = "ident"
) -> Dataset:
    """Keep the cells whose `column` value is in `identities`."""
    return filter_cells(dataset, F.col(column).isin(*identities))


def get_cells_by_identity(
    dataset: Dataset, identities: Sequence, column: str = "ident"
) -> DataFrame:
    """Return the identity and key of each cell whose `column` value is in `identities`."""
    return filter_identities(dataset, identities, column).cells.select(
        column, *dataset.cell_key
    )


def subset_features(dataset: Dataset, keys: DataFrame) -> Dataset:
    """Restrict the default assay to the features whose key appears in `keys`."""
    feature_lookup = Lookup(
        keys.select(dataset.feature_key).distinct(), [dataset.feature_key]
    )

    def filter_table(table: DataFrame) -> DataFrame:
        return feature_lookup.attach(table).select(*table.columns)

    assay = replace(
        dataset.assay().map_layers(filter_table),
        feature_list=filter_table(dataset.features),
    )
    return dataset.with_assay(dataset.default_assay, assay)
