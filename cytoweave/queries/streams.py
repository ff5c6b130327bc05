"""Streaming queries that update tables incrementally. Each call processes the files available so far; call it again
with the same ``output`` to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytoweave.sources.store import resolve_output_dir
from cytoweave.sources.tables import read_table, read_tables, stream_table
from cytoweave.streaming import monitors


def stream_cell_qc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each non-empty cell's QC metrics and pass/fail status as count rows and top-up runs arrive."""
    counts = stream_table(spark, data_dir, "droplet_counts")
    lookup_tables = read_tables(spark, data_dir, "droplets", "genes")
    return monitors.cell_quality(counts, *lookup_tables).catch_up(
        resolve_output_dir(spark, output)
    )


def stream_gene_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each detected gene's detection count, total, mean and variance over all cells as count rows arrive."""
    counts = stream_table(spark, data_dir, "droplet_counts")
    lookup_tables = read_tables(spark, data_dir, "droplets", "genes")
    return monitors.gene_moments(counts, *lookup_tables).catch_up(
        resolve_output_dir(spark, output)
    )


def stream_daily_yield(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate yield per sample and sequencing day. Late-arriving rows update their event-time day."""
    return monitors.daily_yield(
        stream_table(spark, data_dir, "droplet_counts")
    ).catch_up(resolve_output_dir(spark, output))


def stream_metadata_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert cell annotations from a change feed with updates, deletes, duplicates and late-arriving records."""
    notes = stream_table(spark, data_dir, "cell_notes")
    cells = read_table(spark, data_dir, "droplets")
    return monitors.cell_annotations(notes, cells).catch_up(
        resolve_output_dir(spark, output)
    )


def stream_bead_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a 100 by 100 grid of sequencing depth for each bead slice as count rows arrive."""
    counts = stream_table(spark, data_dir, "bead_counts")
    beads = read_table(spark, data_dir, "beads")
    return monitors.bead_depth_grid(counts, beads).catch_up(
        resolve_output_dir(spark, output)
    )
