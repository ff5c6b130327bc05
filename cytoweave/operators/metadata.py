"""Cell metadata: identities and their ordered levels, keyed annotations and additional assays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import DATA, Assay, Dataset
from cytoweave.operators.ordering import with_row_number, with_group_row_number
from cytoweave.runtime import Lookup


def get_levels(cells: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, with a 0-based ``level_idx`` in ascending order."""
    levels = with_row_number(
        cells.select(column).dropna().distinct(), [column], "level_idx"
    )
    return levels.withColumn("level_idx", F.col("level_idx").cast("int"))


def unpivot_labels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str], name: str
) -> DataFrame:
    """Unpivot `columns` to one row per non-null label, with the column name in `name` and its value in ``label``."""
    return df.unpivot(list(id_columns), list(columns), name, "label").filter(
        F.col("label").isNotNull()
    )


def get_label_levels(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ordered levels of each label column: ``label_column``, ``label``, ``level_idx`` and ``n_cells``."""
    labels = unpivot_labels(cells, columns, [], "label_column")
    label_counts = labels.groupBy("label_column", "label").agg(
        F.count("*").alias("n_cells")
    )
    levels = with_group_row_number(
        label_counts, ["label_column"], ["label"], "level_idx"
    )
    return levels.select(
        "label_column", "label", F.col("level_idx").cast("int"), "n_cells"
    )


def set_identity(dataset: Dataset, column: str) -> Dataset:
    """Set ``ident`` to a metadata column cast to string, and store its level order in the ``levels`` model table."""
    ident = F.col(column).cast("string")
    levels = get_levels(dataset.cells, column).select(ident.alias("ident"), "level_idx")
    return dataset.with_cell_column("ident", ident).with_models(levels=levels)


def name_at_position(position: Column, names: Sequence[str], default: Column) -> Column:
    """Return the name at a 0-based position, or `default` if the position is out of range."""
    return F.coalesce(F.get(F.lit(list(names)), position), default.cast("string"))


def rename_levels(dataset: Dataset, names: Sequence[str]) -> Dataset:
    """Rename the identities in level order and add ``level_idx``. Levels beyond the end of `names` are unchanged."""
    new_name = name_at_position(F.col("level_idx"), names, F.col("ident"))
    levels = Lookup(dataset.models["levels"], ["ident"])
    cells = levels.attach(dataset.cells.drop("level_idx"), "left").withColumn(
        "ident", new_name
    )
    return dataset.with_cells(cells).with_models(
        levels=levels.table.withColumn("ident", new_name)
    )


def add_metadata(dataset: Dataset, table: DataFrame) -> Dataset:
    """Left join a table with at most one row per cell onto the cells, replacing columns of the same name.

    Cells missing from the table get nulls; rows for unknown cells are ignored.
    """
    metadata_columns = [
        column for column in table.columns if column not in dataset.cell_key
    ]
    return dataset.with_cells(
        dataset.cells.drop(*metadata_columns).join(
            table, list(dataset.cell_key), "left"
        )
    )


def get_latest_notes(notes: DataFrame) -> DataFrame:
    """Return the latest note per cell and field by ``noted_at`` (nulls are oldest), then by highest ``note_id``."""
    latest = F.max(F.struct("noted_at", "note_id", "field_value")).alias("latest")
    latest_notes = notes.groupBy("cell_id", "field_name").agg(latest)
    return latest_notes.select(
        "cell_id",
        "field_name",
        "latest.field_value",
        "latest.note_id",
        "latest.noted_at",
    )


def pivot_notes(notes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot notes to one row per annotated cell, with the latest value of each of `fields` as a column."""
    latest_notes = get_latest_notes(notes.filter(F.col("field_name").isin(*fields)))
    return (
        latest_notes.groupBy("cell_id")
        .pivot("field_name", list(fields))
        .agg(F.max("field_value"))
    )


def attach_assay(
    dataset: Dataset, name: str, values: DataFrame, feature_key: str = "feature"
) -> Dataset:
    """Add a long-format table of ``value`` per cell and feature as an assay. Raise `ValueError` for unknown cells."""
    cell_key = list(dataset.cell_key)
    unknown_cell = (
        values.select(*cell_key).join(dataset.cells, cell_key, "left_anti").first()
    )
    if unknown_cell is not None:
        raise ValueError(
            f"Assay {name!r} has values for cells that the dataset lacks, such as {unknown_cell.asDict()}."
        )
    return dataset.with_assay(
        name, Assay(feature_key, {DATA: values.select(*cell_key, feature_key, "value")})
    )
