"""Read, validate and load tissue slices that are delivered as folders.

A slice folder is a matrix folder with two additional optional files: ``positions.csv``, with ``barcode,x,y`` lines and
an optional region number, and ``scale_factors.json``, with the factors that convert positions to image pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.operators.ordering import with_row_number
from cytoweave.runtime import Lookup, materialize
from cytoweave.sources.matrix_folders import (
    LOADABLE,
    load_folders,
    named_counts,
    read_folder_lines,
    read_whole_files,
    trimmed_line,
)
from cytoweave.sources.slices import with_scale_factors
from cytoweave.sources.store import Tables, UpsertFolder, merge_latest_partitions
from cytoweave.sources.tables import SPATIAL_KEY

POSITIONS = "positions.csv"
SCALE_FACTORS = "scale_factors.json"
FOLDER_PARTITION_COL = "folder_part"

_COORDINATE_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]+)?\z"


def load_slice_folders(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Run `load_folders`, adding ``x``, ``y`` and ``region_no`` to ``barcodes`` and a ``scale_factors`` table.

    Each spot uses the first position line that matches its barcode exactly. Spots with no matching line or with an
    unparseable coordinate are kept with nulls and recorded in ``quarantine``. A scale factor is null unless its file is
    a well-formed JSON object, of any size, with a numeric value for that key.
    """
    lines = read_folder_lines(spark, root)
    matrix_tables = load_folders(lines)
    position_lines = lines.filter(F.col("file_name") == POSITIONS).withColumn(
        "text", trimmed_line()
    )
    scale_files = read_whole_files(spark, root, SCALE_FACTORS).withColumnRenamed(
        "text", "scale_factors"
    )

    first_positions = position_lines.groupBy(
        "folder", _get_csv_field(0).alias("barcode")
    ).agg(F.min_by("text", "line_no").alias("text"))
    position_cols = {
        "x": _parse_coordinate(_get_csv_field(1)),
        "y": _parse_coordinate(_get_csv_field(2)),
        "region_no": _get_csv_field(3).try_cast("int"),
    }
    spots = materialize(
        matrix_tables["barcodes"]
        .join(first_positions, ["folder", "barcode"], "left")
        .withColumns(position_cols)
    )
    reason = F.when(F.col("text").isNull(), "missing_position").otherwise(
        "unusable_position"
    )
    invalid_positions = spots.filter("x IS NULL OR y IS NULL").select(
        "folder", reason, F.coalesce("text", "barcode")
    )

    loadable_folders = (
        matrix_tables["report"].filter(F.col("status") == LOADABLE).select("folder")
    )
    tables = matrix_tables | {
        "barcodes": spots.drop("text"),
        "scale_factors": with_scale_factors(
            loadable_folders.join(scale_files, "folder", "left")
        ),
        "quarantine": matrix_tables["quarantine"].union(invalid_positions),
    }
    return {
        name: df.withColumn(FOLDER_PARTITION_COL, F.xxhash64("folder"))
        for name, df in tables.items()
    }


def slice_folder_store(spark: SparkSession, path: str) -> UpsertFolder:
    """Return the store for the `load_slice_folders` tables. Reloading a folder replaces only that slice."""
    return UpsertFolder(
        spark,
        path,
        merge_latest_partitions("report", FOLDER_PARTITION_COL, "folder"),
        FOLDER_PARTITION_COL,
    )


def ingest_slices(spark: SparkSession, root: str, store_path: str) -> Tables:
    """Load all slice folders under `root` into a `slice_folder_store` and return its tables."""
    store = slice_folder_store(spark, store_path)
    store.apply(load_slice_folders(spark, root))
    return store.tables()


def read_stored_slice(spark: SparkSession, store_path: str, folder: str) -> Tables:
    """Read one folder's tables from a `slice_folder_store`, scanning only that folder's partition."""
    folder_filter = (F.col(FOLDER_PARTITION_COL) == F.xxhash64(F.lit(folder))) & (
        F.col("folder") == folder
    )
    return {
        name: df.filter(folder_filter)
        for name, df in slice_folder_store(spark, store_path).tables().items()
    }


def summarize_spots(tables: Tables) -> DataFrame:
    """Return every loaded spot with its position, its slice's scale factors, ``n_count`` and ``n_feature``."""
    spot_key = ["folder", "cell_pos"]
    totals = (
        tables["counts"]
        .groupBy(*spot_key)
        .agg(F.sum("umis").alias("n_count"), F.count("*").alias("n_feature"))
    )
    spots = (
        tables["barcodes"]
        .join(totals, spot_key, "left")
        .fillna(0, ["n_count", "n_feature"])
    )
    scale_lookup = Lookup(
        tables["scale_factors"].select(
            "folder", "spot_scale", "hires_scale", "lowres_scale"
        ),
        ["folder"],
    )
    return scale_lookup.attach(
        spots.select(*spot_key, "barcode", "n_count", "n_feature", "x", "y")
    )


def to_input_tables(tables: Tables, platform: str = "spot") -> dict[str, DataFrame]:
    """Convert loaded folders to the input tables ``slices``, ``spots`` and ``spot_counts``, or their bead equivalents.

    Slices are numbered from 0 in folder order. ``report`` and ``quarantine`` are passed through unchanged.
    """
    slices = with_row_number(
        tables["scale_factors"].select("folder", "scale_factors"),
        ["folder"],
        "slice_id",
    )
    metadata_cols = {
        "slice_name": F.col("folder"),
        "platform": F.lit(platform),
        "image_path": F.lit(None).cast("string"),
    }
    slice_id_lookup = Lookup(slices.drop("scale_factors"), ["folder"])
    feature = F.coalesce("symbol", "accession")
    return {
        "slices": slices.withColumns(metadata_cols).drop("folder"),
        f"{platform}s": slice_id_lookup.attach(tables["barcodes"])
        .select(*SPATIAL_KEY, "x", "y", "region_no")
        .distinct(),
        f"{platform}_counts": slice_id_lookup.attach(named_counts(tables)).select(
            *SPATIAL_KEY, feature.alias("feature"), "umis"
        ),
        "report": tables["report"],
        "quarantine": tables["quarantine"],
    }


def read_slice_folders(
    spark: SparkSession, root: str, platform: str = "spot"
) -> dict[str, DataFrame]:
    """Load the folders under `root` and convert them with `to_input_tables`, without storing them."""
    return to_input_tables(load_slice_folders(spark, root), platform)


def _get_csv_field(index: int) -> Column:
    return F.get(F.split("text", ","), index)


def _parse_coordinate(field: Column) -> Column:
    return F.when(field.rlike(_COORDINATE_PATTERN), field.cast("double"))
