"""A small restartable job: filter cells, normalize them and aggregate each gene by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import DATA
from cytoweave.operators.normalize import with_log_normalized_layer
from cytoweave.operators.quality import with_cell_totals
from cytoweave.operators.subset import subset_cells
from cytoweave.plans.stages import Stages
from cytoweave.sources.store import Tables, resolve_output_dir
from cytoweave.sources.tables import DROPLET_TABLES, read_droplets, table_paths


class GroupSummaryJob:
    """Writes the ``cells``, ``values`` and ``summary`` stages. Each method runs its stage and any upstream stages."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        min_features: int = 200,
        max_features: int = 2500,
    ) -> None:
        self._stages = Stages(
            spark,
            output,
            table_paths(data_dir, *DROPLET_TABLES),
            (min_features, max_features),
        )
        self._dataset = read_droplets(spark, data_dir)
        self._in_range = (F.col("n_feature") > min_features) & (
            F.col("n_feature") < max_features
        )

    def cells(self) -> DataFrame:
        """Return the cells whose number of detected genes is strictly between `min_features` and `max_features`."""
        cells_with_totals = with_cell_totals(self._dataset).cells
        return self._stages.tables(
            "cells", lambda: {"cells": cells_with_totals.filter(self._in_range)}
        )["cells"]

    def values(self) -> DataFrame:
        """Return the log-normalized values of the filtered cells."""

        def normalize() -> Tables:
            return {
                "values": with_log_normalized_layer(
                    subset_cells(self._dataset, self.cells())
                ).layer(DATA)
            }

        return self._stages.tables("values", normalize)["values"]

    def summary(self) -> DataFrame:
        """Return ``n_cells``, ``n_detected`` and ``mean_value`` (including zeros) per gate and detected gene."""

        def summarize() -> Tables:
            cell_gates = self.cells().select("cell_id", "gate").dropna()
            gene_totals = (
                self.values().join(cell_gates, "cell_id").groupBy("gate", "gene_idx")
            )
            gene_totals = gene_totals.agg(
                F.count("*").alias("n_detected"), F.sum("value").alias("total")
            )
            gene_stats = gene_totals.join(
                cell_gates.groupBy("gate").agg(F.count("*").alias("n_cells")), "gate"
            )
            mean_value = (F.col("total") / F.col("n_cells")).alias("mean_value")
            return {
                "summary": gene_stats.select(
                    "gate", "gene_idx", "n_cells", "n_detected", mean_value
                )
            }

        return self._stages.tables("summary", summarize)["summary"]


def run_group_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run or resume the job in `output` and return the saved summary."""
    return GroupSummaryJob(spark, data_dir, resolve_output_dir(spark, output)).summary()
