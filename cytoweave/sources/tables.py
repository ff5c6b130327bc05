"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in one directory, and their datasets."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytoweave.dataset import Dataset
from cytoweave.operators.counts import build_dataset
from cytoweave.runtime import run_concurrently

SCHEMAS = {
    "genes": "gene_idx bigint, accession string, symbol string",
    "droplets": "cell_id bigint, sample_id bigint, barcode string, gate int",
    "droplet_counts": "sample_id bigint, cell_id bigint, gene_idx bigint, umis bigint, sequenced_at timestamp",
    "cell_notes": "note_id bigint, cell_id bigint, field_name string, field_value string, noted_at timestamp",
    "matrix_lines": "folder string, file_name string, line_no bigint, line_text string",
    "slice_lines": "folder_id bigint, file_name string, line_no bigint, line_text string",
    "slices": "slice_id bigint, slice_name string, platform string, scale_factors string, image_path string",
    "spots": "slice_id bigint, barcode string, x double, y double, region_no int",
    "spot_counts": "slice_id bigint, barcode string, feature string, umis bigint",
    "beads": "slice_id bigint, barcode string, x double, y double",
    "bead_counts": "slice_id bigint, barcode string, feature string, umis bigint",
    "atlas_cells": (
        "cell_id bigint, donor string, subclass string, celltype string, library_size bigint, latent array<float>"
    ),
    "atlas_counts": "cell_id bigint, feature string, umis bigint",
}
DROPLET_TABLES = ("droplets", "droplet_counts", "genes")
SPOT_TABLES = ("spots", "spot_counts")
BEAD_TABLES = ("beads", "bead_counts")
ATLAS_TABLES = ("atlas_cells", "atlas_counts")
SPATIAL_KEY = ("slice_id", "barcode")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: StructType | str, name: str) -> DataFrame:
    """Validate that `df` has every column in `schema` with the right type and return it. Extra columns are allowed."""
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"Table {name}: {'; '.join(errors)}.")
    return df


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named input tables."""
    return [f"{data_dir}/{name}.parquet" for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return require_columns(
        spark.read.parquet(*table_paths(data_dir, name)), SCHEMAS[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Call `read_table` for several tables, reading their Parquet footers concurrently."""
    return run_concurrently(
        spark, *(lambda name=name: read_table(spark, data_dir, name) for name in names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def read_droplets(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the blood cell dataset, keyed by ``cell_id`` and ``gene_idx``."""
    cells, counts, genes = read_tables(spark, data_dir, *DROPLET_TABLES)
    return build_dataset(cells, counts, feature_key="gene_idx", features=genes)


def read_spots(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the spots of all slices, keyed by ``slice_id``, ``barcode`` and ``feature``."""
    return build_dataset(
        *read_tables(spark, data_dir, *SPOT_TABLES), SPATIAL_KEY, assay="spatial"
    )


def read_beads(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the beads of all slices, keyed by ``slice_id``, ``barcode`` and ``feature``."""
    return build_dataset(
        *read_tables(spark, data_dir, *BEAD_TABLES), SPATIAL_KEY, assay="spatial"
    )


def read_atlas(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the labelled atlas, keyed by ``cell_id`` and ``feature``."""
    return build_dataset(*read_tables(spark, data_dir, *ATLAS_TABLES))
