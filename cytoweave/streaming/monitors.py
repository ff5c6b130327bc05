"""Streaming aggregations over count rows and cell notes.

Top-up sequencing runs add counts to a cell days later, some rows arrive weeks late, and all must be included. There is
therefore no watermark: per-cell state is kept for the stream's lifetime. Use the RocksDB state store for large cohorts.
"""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.functions.columns import sum_columns
from cytoweave.functions.expression import gene_symbol_matches
from cytoweave.functions.geometry import has_finite_coordinates
from cytoweave.operators.counts import (
    filter_to_listed_cells,
    sum_duplicate_counts,
    filter_valid_counts,
)
from cytoweave.operators.metadata import get_latest_notes
from cytoweave.operators.quality import QC_METRICS, QualityLimits, sum_umis_where
from cytoweave.operators.spatial import BIN_KEY, GRID_BINS_PER_AXIS, with_grid_bins
from cytoweave.runtime import Lookup, materialize
from cytoweave.sources.store import (
    CELL_PARTITION_COL,
    VERSION_COL,
    Tables,
    cell_partition_expr,
    merge_latest_by_key,
    prune_by_cell_ids,
    prune_partitions,
)
from cytoweave.sources.tables import SPATIAL_KEY
from cytoweave.streaming.sink import TableStream

EXACT_DECIMAL_TYPE = "decimal(19, 0)"
MICROS_PER_DAY = 86_400_000_000


def cell_quality(
    rows: DataFrame,
    cells: DataFrame,
    genes: DataFrame,
    limits: QualityLimits = QualityLimits(),
) -> TableStream:
    """Track each cell's QC metrics and pass/fail status. Per-cell state is bounded by the number of genes."""
    mito_flags = genes.select(
        "gene_idx", gene_symbol_matches(F.col("symbol")).alias("is_mito")
    )
    metrics = (
        Lookup(mito_flags, ["gene_idx"])
        .attach(filter_valid_counts(rows, "gene_idx"))
        .groupBy("cell_id")
    )
    metrics = metrics.agg(
        F.sum("umis").alias("n_count"),
        F.size(F.collect_set("gene_idx")).cast("bigint").alias("n_feature"),
        (100.0 * sum_umis_where(F.col("is_mito")) / F.sum("umis")).alias("percent_mt"),
        F.max("sequenced_at").alias("last_sequenced_at"),
    )
    qc_results = metrics.select(
        "cell_id", *QC_METRICS, limits.passes().alias("passes"), "last_sequenced_at"
    )

    def compute_changes(batch: DataFrame, _: Tables | None) -> Tables:
        return {"cells": filter_to_listed_cells(batch, cells)}

    return TableStream(
        qc_results,
        compute_changes,
        merge_latest_by_key(cells=["cell_id"]),
        itemgetter("cells"),
    )


def gene_moments(rows: DataFrame, cells: DataFrame, genes: DataFrame) -> TableStream:
    """Track each gene's detection count, total, mean and variance over all listed cells.

    A later row changes the squared count of its (cell, gene) pair, so pair counts are persisted in a table. Each batch
    looks up the previous counts of its pairs, reading only the Parquet pages that contain its cells, and applies the
    deltas to each gene's exact running sums.
    """
    n_cells = F.lit(cells.count())
    pair_key = ["cell_id", "gene_idx"]

    def compute_changes(batch: DataFrame, stored: Tables | None) -> Tables:
        pairs = filter_to_listed_cells(sum_duplicate_counts(batch, pair_key), cells)
        if stored is None:
            pairs = pairs.withColumn("old", F.lit(0))
        else:
            batch_cells = materialize(
                batch.select(cell_partition_expr(), "cell_id").distinct()
            )
            existing_pairs = filter_to_listed_cells(
                prune_by_cell_ids(stored["pairs"], batch_cells), batch_cells
            )
            pairs = pairs.join(
                existing_pairs.withColumnRenamed("umis", "old"), pair_key, "left"
            ).fillna(0, ["old"])
        pairs = materialize(pairs)

        added_umis, old_umis = F.col("umis"), F.col("old")
        deltas = pairs.select(
            "gene_idx",
            (old_umis == 0).cast("bigint").alias("n_detected"),
            added_umis.alias("total_umis"),
            (added_umis.cast(EXACT_DECIMAL_TYPE) * (added_umis + 2 * old_umis)).alias(
                "squares"
            ),
        )
        if stored is not None:
            deltas = deltas.unionByName(stored["genes"].select(*deltas.columns))
        sums = deltas.groupBy("gene_idx").agg(
            *sum_columns("n_detected", "total_umis", "squares")
        )

        total = F.col("total_umis").cast(EXACT_DECIMAL_TYPE)
        variance = F.try_divide(
            (F.col("squares") * n_cells - total * total).cast("double") / n_cells,
            n_cells - 1,
        )
        return {
            "pairs": pairs.select(
                *pair_key, (added_umis + old_umis).alias("umis"), cell_partition_expr()
            ),
            "genes": sums.withColumns(
                {"mean": F.col("total_umis") / n_cells, "variance": variance}
            ),
        }

    valid_counts = filter_valid_counts(rows, "gene_idx", genes).select(
        *pair_key, "umis"
    )
    merge = merge_latest_by_key(
        pairs=[CELL_PARTITION_COL, *pair_key], genes=["gene_idx"]
    )
    return TableStream(
        valid_counts,
        compute_changes,
        merge,
        lambda tables: tables["genes"].drop("squares"),
        is_aggregated=False,
        partition=CELL_PARTITION_COL,
    )


def daily_yield(rows: DataFrame) -> TableStream:
    """Track the number of rows, invalid rows, UMIs and distinct cells per sample and UTC sequencing day.

    State is keyed by cell and day, so a large sample is spread across all tasks. Each batch re-aggregates only the days
    it contains.
    """
    epoch_day = F.floor(F.unix_micros("sequenced_at") / MICROS_PER_DAY).cast("int")
    is_valid = F.coalesce(F.col("umis") > 0, F.lit(False))
    per_cell = rows.groupBy("sample_id", epoch_day.alias("run_day"), "cell_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid).alias("n_unusable"),
        F.sum(F.when(is_valid, F.col("umis")).otherwise(0)).alias("total_umis"),
    )
    day_label = F.coalesce(
        F.date_from_unix_date("run_day").cast("string"), F.lit("unknown")
    )
    per_cell = per_cell.withColumn("run_day", day_label)
    day_key = ["sample_id", "run_day"]

    def compute_changes(batch: DataFrame, stored: Tables | None) -> Tables:
        cell_days = batch
        if stored is not None:
            stored_cell_days = prune_partitions(stored["cell_days"], batch, "run_day")
            stored_cell_days = stored_cell_days.join(
                batch.select(*day_key).distinct(), day_key, "left_semi"
            )
            cell_days = batch.unionByName(
                stored_cell_days.join(batch, [*day_key, "cell_id"], "left_anti")
            )
        sum_aggs = sum_columns("n_rows", "n_unusable", "total_umis")
        daily_totals = cell_days.groupBy(*day_key).agg(
            *sum_aggs, F.count_if(F.col("total_umis") > 0).alias("n_cells")
        )
        return {"cell_days": batch, "days": daily_totals}

    def build_report(tables: Tables) -> DataFrame:
        return tables["days"].select(
            *day_key, "n_rows", "n_unusable", "total_umis", "n_cells"
        )

    merge = merge_latest_by_key(cell_days=[*day_key, "cell_id"], days=day_key)
    return TableStream(
        per_cell, compute_changes, merge, build_report, partition="run_day"
    )


def cell_annotations(notes: DataFrame, cells: DataFrame) -> TableStream:
    """Track the latest value of each cell's fields. Notes for unknown cells go to the ``quarantine`` table.

    A note that clears a field is kept as a tombstone, so that a late-arriving older note cannot restore the value.
    """

    def compute_changes(batch: DataFrame, _: Tables | None) -> Tables:
        unmatched_notes = batch.distinct().join(cells, "cell_id", "left_anti")
        return {
            "notes": filter_to_listed_cells(get_latest_notes(batch), cells),
            "quarantine": unmatched_notes,
        }

    def merge(tables: Tables) -> Tables:
        merged = {
            "notes": get_latest_notes(tables["notes"]),
            "quarantine": tables["quarantine"].drop(VERSION_COL).distinct(),
        }
        return {
            name: df.withColumn(VERSION_COL, F.lit(0)) for name, df in merged.items()
        }

    def get_current_values(tables: Tables) -> DataFrame:
        return tables["notes"].dropna(subset=["field_value"])

    return TableStream(
        notes, compute_changes, merge, get_current_values, is_aggregated=False
    )


def bead_depth_grid(
    rows: DataFrame, beads: DataFrame, cuts: int = GRID_BINS_PER_AXIS
) -> TableStream:
    """Track total UMIs and mean depth per grid bin of each bead slice.

    Each batch is summed per bead and then added to the stored bin totals.
    """
    binned_beads = with_grid_bins(beads.filter(has_finite_coordinates()), cuts).select(
        *BIN_KEY, "barcode"
    )
    binned_beads = materialize(
        binned_beads.join(
            binned_beads.groupBy(*BIN_KEY).agg(F.count("*").alias("n_beads")),
            list(BIN_KEY),
        )
    )

    def compute_changes(batch: DataFrame, stored: Tables | None) -> Tables:
        deltas = sum_duplicate_counts(batch, SPATIAL_KEY).join(
            binned_beads, list(SPATIAL_KEY)
        )
        deltas = deltas.select(*BIN_KEY, "n_beads", F.col("umis").alias("total_umis"))
        if stored is not None:
            deltas = deltas.unionByName(
                stored["bins"]
                .join(deltas, list(BIN_KEY), "left_semi")
                .drop("mean_depth")
            )
        bins = deltas.groupBy(*BIN_KEY, "n_beads").agg(
            F.sum("total_umis").alias("total_umis")
        )
        return {
            "bins": bins.withColumn(
                "mean_depth", F.col("total_umis") / F.col("n_beads")
            )
        }

    merge = merge_latest_by_key(bins=BIN_KEY)
    return TableStream(
        filter_valid_counts(rows, "feature"),
        compute_changes,
        merge,
        itemgetter("bins"),
        is_aggregated=False,
    )
