"""Union datasets or slices that have colliding barcodes and different feature lists."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import Assay, Dataset
from cytoweave.operators.metadata import get_levels
from cytoweave.operators.ordering import with_row_number
from cytoweave.runtime import Lookup


def union_datasets(
    datasets: Mapping[str, Dataset], source_column: str = "orig_ident"
) -> Dataset:
    """Union datasets with the same keys, storing each one's name in `source_column`, which is added to the cell key.

    Assays and layers common to all inputs are kept, with the union of their features. Embeddings, graphs and
    models are specific to one input, so they are dropped.
    """
    first = next(iter(datasets.values()))
    if any(dataset.cell_key != first.cell_key for dataset in datasets.values()):
        raise ValueError("Only datasets with the same cell key can be stacked.")

    def union_tables(get_table) -> DataFrame:
        tables = [
            get_table(dataset).withColumn(source_column, F.lit(name))
            for name, dataset in datasets.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
        )

    def union_assay(name: str) -> Assay:
        feature_key = first.assay(name).feature_key
        features = (
            union_tables(lambda dataset: dataset.assay(name).features)
            .select(feature_key)
            .distinct()
        )
        common_layers = set.intersection(
            *(set(dataset.assay(name).layers) for dataset in datasets.values())
        )
        layers = {
            layer: union_tables(partial(Dataset.layer, name=layer, assay=name))
            for layer in sorted(common_layers)
        }
        return Assay(feature_key, layers, features)

    common_assays = [
        name
        for name in first.assays
        if all(name in dataset.assays for dataset in datasets.values())
    ]
    default_assay = (
        first.default_assay
        if first.default_assay in common_assays
        else next(iter(common_assays), None)
    )
    cells = union_tables(lambda dataset: dataset.cells)
    return Dataset(
        cells,
        (source_column, *first.cell_key),
        {name: union_assay(name) for name in common_assays},
        default_assay,
    )


def with_surrogate_key(dataset: Dataset, name: str) -> Dataset:
    """Rekey every table with a surrogate key column that numbers the cells from 0, ordered by the old key."""
    old_key = list(dataset.cell_key)
    cells = with_row_number(dataset.cells, old_key, name)

    def rekey(table: DataFrame) -> DataFrame:
        return cells.select(*old_key, name).join(table, old_key).drop(*old_key)

    return replace(
        dataset,
        cells=cells,
        cell_key=(name,),
        assays={
            assay_name: assay.map_layers(rekey)
            for assay_name, assay in dataset.assays.items()
        },
        cell_tables={
            table_name: rekey(table)
            for table_name, table in dataset.cell_tables.items()
        },
        graphs={},
    )


def merge_slice_datasets(dataset: Dataset, slices: DataFrame) -> Dataset:
    """Merge spots keyed by slice and barcode into one dataset keyed by ``merged_id``.

    Adds ``slice_pos`` (1-based), ``cell_name`` (a unique concatenation of barcode and slice position) and
    ``orig_ident`` (the slice name).
    """
    positions = get_levels(dataset.cells, "slice_id").select(
        "slice_id", (F.col("level_idx") + 1).alias("slice_pos")
    )
    slice_info = positions.join(
        slices.select("slice_id", F.col("slice_name").alias("orig_ident")),
        "slice_id",
        "left",
    )
    cells = Lookup(slice_info, ["slice_id"]).attach(dataset.cells)
    cells = cells.withColumn("cell_name", F.concat_ws("_", "barcode", "slice_pos"))
    return with_surrogate_key(dataset.with_cells(cells), "merged_id")
