"""Queries that load, validate, reshape and save datasets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import DATA, Dataset
from cytoweave.functions.expression import gene_symbol_matches
from cytoweave.operators.counts import (
    CountRowValidator,
    build_dataset,
    summarize_matrix,
    compute_matrix_totals,
    materialize_counts,
)
from cytoweave.operators.merge import merge_slice_datasets
from cytoweave.operators.metadata import (
    add_metadata,
    get_label_levels,
    pivot_notes,
    rename_levels,
    set_identity,
    unpivot_labels,
)
from cytoweave.operators.names import resolve_symbols, with_unique_names
from cytoweave.operators.normalize import with_log_normalized_layer
from cytoweave.operators.quality import filter_min_support, with_cell_totals
from cytoweave.operators.subset import filter_identities
from cytoweave.operators.summaries import get_feature_values, preview_matrix
from cytoweave.plans.cluster_report import BLOOD_MARKERS
from cytoweave.plans.guided_clustering import BLOOD_CELL_TYPES
from cytoweave.runtime import run_concurrently
from cytoweave.sources.count_store import CountStore
from cytoweave.sources.datasets import load_dataset, save_dataset
from cytoweave.sources.matrix_folders import folder_report
from cytoweave.sources.slices import load_slices, slice_report, slice_store
from cytoweave.sources.store import resolve_output_dir, save_tables
from cytoweave.sources.tables import (
    read_atlas,
    read_beads,
    read_droplets,
    read_spots,
    read_table,
    read_tables,
)

SELECTED_GATES = (1, 2, 3, 4, 6, 7)
NOTE_FIELDS = ("review", "hashtag", "comment")


def validate_matrix_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each input matrix folder can be loaded, before downstream steps depend on it."""
    return save_tables(
        output, report=folder_report(read_table(spark, data_dir, "matrix_lines"))
    )["report"]


def create_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the blood cells with unique gene names, dropping low-coverage cells and rare genes; return cell totals."""
    raw = read_droplets(spark, data_dir)
    dataset = with_cell_totals(
        filter_min_support(raw.with_features(with_unique_names(raw.features)))
    )
    return save_dataset(dataset, output).cells.select(
        "cell_id", "sample_id", "barcode", "n_count", "n_feature"
    )


def load_spatial_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each slice so that it can be read independently, and report the accepted and rejected data per slice."""
    store = slice_store(spark, resolve_output_dir(spark, output))
    store.apply(
        load_slices(
            *read_tables(
                spark,
                data_dir,
                "slices",
                "spots",
                "spot_counts",
                "beads",
                "bead_counts",
            )
        )
    )
    return slice_report(store.tables())


def load_atlas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the atlas with the ordered levels of both label columns; return cell, gene and UMI counts per label."""
    label_columns = ["subclass", "celltype"]
    label_key = ["label_column", "label"]
    atlas = read_atlas(spark, data_dir)
    atlas = save_dataset(
        atlas.with_models(levels=get_label_levels(atlas.cells, label_columns)), output
    )
    labelled_counts = atlas.counts.join(
        unpivot_labels(atlas.cells, label_columns, ["cell_id"], "label_column"),
        "cell_id",
    )
    totals = compute_matrix_totals(labelled_counts, "feature", label_key).drop(
        "n_entries"
    )
    return (
        atlas.models["levels"]
        .join(totals, label_key, "left")
        .fillna(0, ["n_features", "total_umis"])
    )


def save_and_restore_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the normalised atlas and summarise each cell from the reloaded copy, to show the round trip is lossless."""
    atlas = with_log_normalized_layer(materialize_counts(read_atlas(spark, data_dir)))
    latent = atlas.cells.select("cell_id", "latent")
    atlas = atlas.with_cell_tables(latent=latent).with_cells(atlas.cells.drop("latent"))
    output = resolve_output_dir(spark, output)
    save_dataset(atlas, output)

    restored = load_dataset(spark, output)
    sums = (
        restored.layer(DATA, "rna")
        .groupBy("cell_id")
        .agg(F.sum("value").alias("normalized_sum"))
    )
    cells = with_cell_totals(
        add_metadata(add_metadata(restored, restored.cell_tables["latent"]), sums)
    ).cells
    columns = [
        "cell_id",
        "subclass",
        "celltype",
        "latent",
        "n_count",
        "n_feature",
        "normalized_sum",
    ]
    return cells.fillna(0.0, ["normalized_sum"]).select(*columns)


def count_row_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the valid count rows, quarantine the rest, and return totals by validation status for each input sample."""
    cells, raw_counts, genes = read_tables(
        spark, data_dir, "droplets", "droplet_counts", "genes"
    )
    validator = CountRowValidator(raw_counts, cells, ["cell_id"], "gene_idx", genes)
    counts = build_dataset(
        cells, raw_counts, feature_key="gene_idx", features=genes
    ).counts
    tables = save_tables(
        output,
        counts=counts,
        quarantine=validator.rejected_rows(),
        audit=validator.totals("sample_id"),
    )
    return tables["audit"]


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and density of each of the four count matrices."""
    readers = {
        "droplet": read_droplets,
        "spot": read_spots,
        "bead": read_beads,
        "atlas": read_atlas,
    }
    datasets = run_concurrently(
        spark, *(partial(reader, spark, data_dir) for reader in readers.values())
    )
    summaries = (
        summarize_matrix(dataset).select(F.lit(name).alias("assay"), "*")
        for name, dataset in zip(readers, datasets)
    )
    return reduce(DataFrame.unionByName, summaries)


def matrix_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three genes and first ten cells of each sample's matrix, including zeros."""
    preview = preview_matrix(
        read_droplets(spark, data_dir), by="sample_id", label="symbol"
    )
    return preview.select(
        "sample_id", "gene_pos", "cell_pos", "symbol", "barcode", "umis"
    )


def clean_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unique name without underscores for each gene, flagging renamed and mitochondrial genes."""
    feature = F.col("feature")
    return with_unique_names(read_table(spark, data_dir, "genes")).select(
        "gene_idx",
        feature,
        (feature != F.col("symbol")).alias("renamed"),
        gene_symbol_matches(feature).alias("is_mito"),
    )


def rename_identities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Set cell identities from the sorter gate and rename them to cell types, in the order of the gates present."""
    dataset = Dataset(read_table(spark, data_dir, "droplets"), ("cell_id",))
    renamed = save_dataset(
        rename_levels(set_identity(dataset, "gate"), BLOOD_CELL_TYPES), output
    )
    return renamed.cells.select("cell_id", "gate", "level_idx", "ident")


def add_cell_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add a column to the cell table for each of the `NOTE_FIELDS`, holding the latest note."""
    cells, notes = read_tables(spark, data_dir, "droplets", "cell_notes")
    annotated = add_metadata(
        Dataset(cells, ("cell_id",)), pivot_notes(notes, NOTE_FIELDS)
    )
    return save_dataset(annotated, output).cells.select(
        "cell_id", "sample_id", *NOTE_FIELDS
    )


def fetch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's gate and its raw and normalised `BLOOD_MARKERS` values in long format."""
    dataset = read_droplets(spark, data_dir)
    gene_values = get_feature_values(
        dataset, resolve_symbols(dataset.features, BLOOD_MARKERS)
    )
    gates = dataset.cells.select(
        "cell_id",
        F.lit("gate"),
        F.col("gate").cast("bigint"),
        F.col("gate").cast("double"),
    )
    return gene_values.select(
        "cell_id", "name", F.col("umis").alias("raw_value"), "value"
    ).union(gates)


def subset_by_identity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cells in `SELECTED_GATES` with their counts and notes, and return per-cell totals of both."""
    all_notes = read_table(spark, data_dir, "cell_notes").distinct()
    dataset = read_droplets(spark, data_dir).with_cell_tables(notes=all_notes)
    subset = save_dataset(filter_identities(dataset, SELECTED_GATES, "gate"), output)
    note_counts = (
        subset.cell_tables["notes"]
        .groupBy("cell_id")
        .agg(F.count("*").alias("n_notes"))
    )
    cells = with_cell_totals(add_metadata(subset, note_counts)).cells.fillna(
        0, ["n_notes"]
    )
    return cells.select(
        "cell_id",
        "gate",
        "barcode",
        F.col("n_feature").alias("n_entries"),
        "n_count",
        "n_notes",
    )


def merge_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all spot slices as one dataset with a single key and unique spot names; return its spots."""
    merged = save_dataset(
        merge_slice_datasets(
            read_spots(spark, data_dir), read_table(spark, data_dir, "slices")
        ),
        output,
    )
    return with_cell_totals(merged).cells.select(
        "slice_id",
        "barcode",
        "slice_pos",
        "cell_name",
        "merged_id",
        "orig_ident",
        "x",
        "y",
        "n_count",
        "n_feature",
    )


def upsert_topup_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each cell's first sequencing run, upsert the later runs, and return the renormalised matrix.

    Rerunning with the same `output` incrementally merges the count files that have arrived since the last call.
    """
    store = CountStore(spark, resolve_output_dir(spark, output))
    store.catch_up(data_dir)
    return store.read()
