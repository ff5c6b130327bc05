"""Save and load datasets losslessly, with one table per component."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from cytoweave.dataset import Assay, Dataset
from cytoweave.sources.store import Snapshot, SnapshotStore, Tables, resolve_output_dir

_SECTIONS = ("cell_tables", "graphs", "models")


def save_dataset(
    dataset: Dataset, output: str | None, properties: Mapping[str, Any] | None = None
) -> Dataset:
    """Save a dataset as a new snapshot, superseding any earlier one in `output`, and return the saved copy."""
    tables = {"cells": dataset.cells}
    for name, assay in dataset.assays.items():
        if assay.feature_list is not None:
            tables[f"assays/{name}/features"] = assay.feature_list
        tables |= {
            f"assays/{name}/layers/{layer}": df for layer, df in assay.layers.items()
        }
    for section in _SECTIONS:
        tables |= {
            f"{section}/{name}": df for name, df in getattr(dataset, section).items()
        }
    metadata = {
        "cell_key": list(dataset.cell_key),
        "default_assay": dataset.default_assay,
        "assays": {
            name: {"feature_key": assay.feature_key, "layers": list(assay.layers)}
            for name, assay in dataset.assays.items()
        },
        **{section: list(getattr(dataset, section)) for section in _SECTIONS},
    }

    def derive_feature_tables(snapshot: Snapshot) -> Tables:
        assays_without_feature_list = (
            name for name, assay in dataset.assays.items() if assay.feature_list is None
        )
        return {
            f"assays/{name}/features": _load_assay(snapshot, name).features
            for name in assays_without_feature_list
        }

    spark = dataset.cells.sparkSession
    store = SnapshotStore(spark, resolve_output_dir(spark, output))
    return dataset_from_snapshot(
        store.write(
            tables,
            {**(properties or {}), "dataset": metadata},
            derived=derive_feature_tables,
        )
    )


def load_dataset(spark: SparkSession, path: str) -> Dataset:
    """Load the latest committed snapshot at `path`, after validating its tables against the manifest."""
    return dataset_from_snapshot(SnapshotStore(spark, path).latest().validated())


def dataset_from_snapshot(snapshot: Snapshot) -> Dataset:
    """Reconstruct a dataset from a snapshot."""
    metadata = snapshot.properties["dataset"]
    assays = {
        name: replace(
            _load_assay(snapshot, name),
            feature_list=snapshot.read(f"assays/{name}/features"),
        )
        for name in metadata["assays"]
    }
    sections = {
        section: {
            name: snapshot.read(f"{section}/{name}") for name in metadata[section]
        }
        for section in _SECTIONS
    }
    return Dataset(
        snapshot.read("cells"),
        tuple(metadata["cell_key"]),
        assays,
        metadata["default_assay"],
        **sections,
    )


def _load_assay(snapshot: Snapshot, assay: str) -> Assay:
    metadata = snapshot.properties["dataset"]["assays"][assay]
    layers = {
        layer: snapshot.read(f"assays/{assay}/layers/{layer}")
        for layer in metadata["layers"]
    }
    return Assay(metadata["feature_key"], layers)
