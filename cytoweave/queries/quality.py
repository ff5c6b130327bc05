"""Quality control (QC) queries for the blood cell dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.functions.statistics import correlation
from cytoweave.operators.quality import (
    KEPT,
    QC_METRICS,
    QualityLimits,
    filter_quality,
    with_quality_metrics,
    materialize_cells,
)
from cytoweave.operators.summaries import (
    compute_approx_percentiles,
    summarize_distributions,
    unpivot_metrics,
)
from cytoweave.sources.datasets import save_dataset
from cytoweave.sources.store import save_tables
from cytoweave.sources.tables import read_droplets


def cell_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's UMI count, detected gene count and mitochondrial percentage to identify low-quality cells."""
    return with_quality_metrics(read_droplets(spark, data_dir)).cells.select(
        "cell_id", "sample_id", *QC_METRICS
    )


def qc_filter_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the QC-passing cells with their counts, and return a per-sample summary of passes and failure reasons."""
    dataset = materialize_cells(with_quality_metrics(read_droplets(spark, data_dir)))
    save_dataset(filter_quality(dataset), output)

    qc_status = F.col("verdict")
    return (
        dataset.cells.withColumn("verdict", QualityLimits().verdict())
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_cells"),
            *(
                F.count_if(qc_status == reason).alias(reason)
                for reason in ("too_few", "too_many", "high_mt")
            ),
            F.count_if(qc_status == KEPT).alias("n_kept"),
            F.sum(F.when(qc_status == KEPT, F.col("n_feature")).otherwise(0)).alias(
                "kept_entries"
            ),
            F.sum(F.when(qc_status == KEPT, F.col("n_count")).otherwise(0)).alias(
                "kept_umis"
            ),
        )
    )


def qc_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles and mean of each QC metric per sample."""
    values = unpivot_metrics(
        cell_qc_metrics(spark, data_dir), ["sample_id", "cell_id"], QC_METRICS
    )
    return summarize_distributions(values, ["sample_id", "metric"], ["cell_id"])


def qc_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1 to 99 of each metric over non-empty cells in one pass, for choosing QC thresholds."""
    cells = cell_qc_metrics(spark, data_dir).filter(F.col("n_count") > 0)
    return compute_approx_percentiles(
        unpivot_metrics(cells, [], QC_METRICS), ["metric"]
    )


def qc_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save non-empty cells' metrics for scatter plots, and correlate depth with the other two metrics per sample."""
    cells = save_tables(
        output, cells=cell_qc_metrics(spark, data_dir).filter(F.col("n_count") > 0)
    )["cells"]
    return cells.groupBy("sample_id").agg(
        F.count("*").alias("n_cells"),
        correlation(F.col("n_count"), F.col("percent_mt")).alias("r_count_mt"),
        correlation(F.col("n_count"), F.col("n_feature")).alias("r_count_feature"),
    )
