"""The annotated sparse matrix passed between analysis steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

COUNTS = "counts"
DATA = "data"


@dataclass(frozen=True)
class Assay:
    """One type of measurement over a dataset's cells, such as genes or predicted classes.

    A layer has one row per cell and feature; a missing row means zero. The ``counts`` layer stores ``umis``, which are
    integers unless counts were allocated fractionally. All other layers store doubles in ``value``.

    Attributes:
        feature_key: the column that identifies a feature.
        layers: the layers, keyed by name.
        feature_list: one metadata row per feature, if the features were provided rather than inferred from the data.
        unsummed: optional raw rows of ``counts`` before aggregation; see `Dataset.count_rows`.
    """

    feature_key: str
    layers: Mapping[str, DataFrame]
    feature_list: DataFrame | None = None
    unsummed: DataFrame | None = None

    @property
    def features(self) -> DataFrame:
        """The feature list if set, otherwise the distinct features in the first layer."""
        if self.feature_list is not None:
            return self.feature_list
        return next(iter(self.layers.values())).select(self.feature_key).distinct()

    def map_layers(self, transform: Callable[[DataFrame], DataFrame]) -> Assay:
        """Apply a row filter or key remapping to every layer."""
        return replace(
            self,
            layers={name: transform(layer) for name, layer in self.layers.items()},
            unsummed=None,
        )


@dataclass(frozen=True)
class Dataset:
    """An immutable collection of lazy DataFrames describing one set of cells, spots or beads.

    Attributes:
        cells: one metadata row per cell. This is the source of truth for which cells exist, with or without counts.
        cell_key: the columns that identify a cell in `cells`, in all layers and in `cell_tables`.
        assays: the measurements, keyed by name.
        default_assay: the name of the assay that operators use.
        cell_tables: additional tables keyed by cell, such as component scores, layouts and notes.
        graphs: edge tables of cell pairs.
        models: tables that are not keyed by cell, such as loadings and label levels.
    """

    cells: DataFrame
    cell_key: tuple[str, ...]
    assays: Mapping[str, Assay] = field(default_factory=dict)
    default_assay: str | None = None
    cell_tables: Mapping[str, DataFrame] = field(default_factory=dict)
    graphs: Mapping[str, DataFrame] = field(default_factory=dict)
    models: Mapping[str, DataFrame] = field(default_factory=dict)

    def assay(self, name: str | None = None) -> Assay:
        """Return the named assay, or the default assay if no name is given."""
        name = name or self.default_assay
        if name not in self.assays:
            raise KeyError(f"No assay {name!r}; the dataset has {sorted(self.assays)}.")
        return self.assays[name]

    def layer(self, name: str, assay: str | None = None) -> DataFrame:
        """Return a layer of the given assay, or of the default assay if none is given."""
        layers = self.assay(assay).layers
        if name not in layers:
            raise KeyError(f"No layer {name!r}; the assay has {sorted(layers)}.")
        return layers[name]

    @property
    def counts(self) -> DataFrame:
        return self.layer(COUNTS)

    @property
    def count_rows(self) -> DataFrame:
        """The raw counts if available, which saves a shuffle in steps that only sum per cell and then join `cells`.

        A count may be split across multiple rows, and rows for cells outside the dataset may be present.
        """
        raw_counts = self.assay().unsummed
        return self.counts if raw_counts is None else raw_counts

    @property
    def features(self) -> DataFrame:
        return self.assay().features

    @property
    def feature_key(self) -> str:
        return self.assay().feature_key

    def with_cells(self, cells: DataFrame) -> Dataset:
        """Replace the cell metadata with another table covering the same cells."""
        return replace(self, cells=cells)

    def with_cell_column(self, name: str, value: Column) -> Dataset:
        """Add or replace a derived metadata column."""
        return self.with_cells(self.cells.withColumn(name, value))

    def with_assay(self, name: str, assay: Assay) -> Dataset:
        return replace(
            self,
            assays={**self.assays, name: assay},
            default_assay=self.default_assay or name,
        )

    def with_default_assay(self, name: str) -> Dataset:
        self.assay(name)
        return replace(self, default_assay=name)

    def with_layer(self, name: str, layer: DataFrame) -> Dataset:
        assay = self.assay()
        raw_counts = None if name == COUNTS else assay.unsummed
        updated_assay = replace(
            assay, layers={**assay.layers, name: layer}, unsummed=raw_counts
        )
        return self.with_assay(self.default_assay, updated_assay)

    def with_features(self, features: DataFrame) -> Dataset:
        """Replace the default assay's feature table with another table covering the same features."""
        return self.with_assay(
            self.default_assay, replace(self.assay(), feature_list=features)
        )

    def with_cell_tables(self, **tables: DataFrame) -> Dataset:
        return replace(self, cell_tables={**self.cell_tables, **tables})

    def with_graphs(self, **graphs: DataFrame) -> Dataset:
        return replace(self, graphs={**self.graphs, **graphs})

    def with_models(self, **models: DataFrame) -> Dataset:
        return replace(self, models={**self.models, **models})
