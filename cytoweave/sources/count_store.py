"""A persistent count matrix that upserts top-up sequencing runs and keeps its normalized values up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytoweave.functions.expression import log_level
from cytoweave.operators.counts import filter_to_listed_cells, filter_valid_counts
from cytoweave.runtime import attach, materialize
from cytoweave.sources.store import (
    CELL_PARTITION_COL,
    UpsertFolder,
    cell_partition_expr,
    list_file_fingerprints,
    merge_latest_partitions,
    prune_by_cell_ids,
)
from cytoweave.sources.tables import DROPLET_TABLES, read_tables, table_paths


class CountStore:
    """An incremental store of ``umis`` and the log-normalized ``value`` per ``cell_id`` and ``gene_idx``.

    Results match a single full load. Each batch rewrites only the affected cells, since their totals change. A cell's
    first run consists of its rows with the earliest or a null ``sequenced_at``. The ``outcome`` column records the
    effect of later runs on each cell-gene pair: ``inserted``, ``updated`` or ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = UpsertFolder(
            spark,
            path,
            merge_latest_partitions("cells", CELL_PARTITION_COL, "cell_id"),
            CELL_PARTITION_COL,
        )

    def add(self, counts_df: DataFrame, *names: str, start_over: bool = False) -> None:
        """Upsert a batch of valid counts. Idempotent: replaying it under any of its `names` is a no-op."""
        if not start_over and not self._folder.deliveries().isdisjoint(names):
            return
        cells_df = materialize(
            counts_df.select(cell_partition_expr(), "cell_id").distinct()
        )
        sequenced_at = F.col("sequenced_at")
        time_cols = (
            sequenced_at.alias("first_at"),
            sequenced_at.alias("last_at"),
            sequenced_at.isNull().alias("untimed"),
        )
        combined_df = counts_df.select("cell_id", "gene_idx", "umis", *time_cols)
        if not start_over and not self._folder.is_empty():
            existing_df = prune_by_cell_ids(self._folder.tables()["counts"], cells_df)
            combined_df = combined_df.union(
                filter_to_listed_cells(existing_df, cells_df).select(
                    *combined_df.columns
                )
            )
        merged_df = combined_df.groupBy("cell_id", "gene_idx").agg(
            F.sum("umis").alias("umis"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.some("untimed").alias("untimed"),
        )
        # Each cell now has at most one row per gene, which bounds the window partition size.
        total_umis, first_run_at = (
            agg_expr.over(Window.partitionBy("cell_id"))
            for agg_expr in (F.sum("umis"), F.min("first_at"))
        )
        topup_outcome = F.when(
            F.col("untimed") | (F.col("first_at") == first_run_at), "updated"
        ).otherwise("inserted")
        outcome = F.when(F.col("last_at") > first_run_at, topup_outcome).otherwise(
            "kept"
        )
        derived_cols = {
            "value": log_level(F.col("umis"), total_umis),
            "outcome": outcome,
            CELL_PARTITION_COL: cell_partition_expr(),
        }
        self._folder.apply(
            {"cells": cells_df, "counts": merged_df.withColumns(derived_cols)},
            *names,
            start_over=start_over,
        )

    def catch_up(self, data_dir: str) -> None:
        """Ingest unprocessed ``droplet_counts`` files, loading each cell's first run before its later runs.

        Counts can't be retracted, so the store is rebuilt if an ingested file was modified or deleted, or if the cell
        or gene list has changed.
        """
        cells_df, counts_df, genes_df = read_tables(
            self._spark, data_dir, *DROPLET_TABLES
        )
        file_fingerprints = dict(
            list_file_fingerprints(
                self._spark, *table_paths(data_dir, "droplet_counts")
            ).collect()
        )
        (metadata_fingerprint,) = (
            list_file_fingerprints(
                self._spark, *table_paths(data_dir, "droplets", "genes")
            )
            .agg(F.bit_xor("stamp"))
            .first()
        )
        batch_names = [
            {
                path: f"{run} runs {fingerprint} {metadata_fingerprint}"
                for path, fingerprint in file_fingerprints.items()
            }
            for run in ("first", "later")
        ]
        is_stale = not self._folder.deliveries() <= {
            name for names_by_path in batch_names for name in names_by_path.values()
        }
        for run_idx, names_by_path in enumerate(batch_names):
            start_over = is_stale and run_idx == 0
            applied_batches = set() if start_over else self._folder.deliveries()
            if pending_batches := {
                path: name
                for path, name in names_by_path.items()
                if name not in applied_batches
            }:
                valid_df = filter_valid_counts(
                    counts_df.filter(
                        F.col("_metadata.file_path").isin(*pending_batches)
                    ),
                    "gene_idx",
                    genes_df,
                )
                self.add(
                    split_runs(valid_df, cells_df)[run_idx],
                    *pending_batches.values(),
                    start_over=start_over,
                )

    def read(self) -> DataFrame:
        return self._folder.tables()["counts"].select(
            "cell_id", "gene_idx", "umis", "value", "outcome"
        )


def split_runs(
    counts_df: DataFrame, cells_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the counts of cells in `cells_df` into first runs (earliest or null ``sequenced_at``) and top-up runs."""
    start_times_df = counts_df.groupBy("cell_id").agg(
        F.min("sequenced_at").alias("_start")
    )
    joined_df = attach(
        counts_df, filter_to_listed_cells(start_times_df, cells_df), ["cell_id"]
    )
    is_topup = F.coalesce(F.col("sequenced_at") > F.col("_start"), F.lit(False))
    return joined_df.filter(~is_topup).drop("_start"), joined_df.filter(is_topup).drop(
        "_start"
    )
