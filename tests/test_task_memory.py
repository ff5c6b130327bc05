"""Test that per-task memory usage does not grow with the number of input blocks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cytoweave.arrow import Columns
from cytoweave.operators import cell_rows
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.eigen import leading_eigenpairs
from cytoweave.operators.pca import _fit_in_single_task
from tests.inputs import make_dataset


def test_blocks_per_partition_stay_bounded_as_cell_count_grows(spark):
    max_blocks = []
    for n_cells in (70_000, 280_000):
        blocks = pack_cells(make_dataset(spark, np.ones((n_cells, 1))))
        max_blocks.append(
            blocks.packed.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_blocks[1] <= max_blocks[0] + 1


def test_large_counts_partition_is_aggregated_in_bounded_chunks(spark):
    counts_df = spark.range(0, 500_000, 1, 1).selectExpr(
        "0L AS cell_id", "id % 2 AS feature", "1L AS umis"
    )
    feature_index = cell_rows.FeatureIndex("feature", pa.array([0, 1]))
    partial_sums_df = feature_index.spread(
        feature_index.gathered(counts_df, ["cell_id"])
    )
    assert partial_sums_df.agg(F.max("umis"), F.sum("umis")).first() == (
        50_000,
        500_000,
    )


@pytest.mark.parametrize("n_cells, n_features", [(1900, 2000), (2100, 2000)])
def test_single_task_pca_peak_memory_stays_near_gram_matrix_size(n_cells, n_features):
    rng = np.random.default_rng(0)
    features = np.arange(n_features)
    counts = rng.poisson(
        rng.gamma(0.3, 1, (n_cells, 3)) @ rng.gamma(0.3, 1, (3, n_features))
    ).astype(float)

    def make_block(offset: int) -> Columns:
        chunk = counts[offset : offset + 400]
        columns, rows = np.nonzero(chunk.T)
        starts = np.searchsorted(columns, np.arange(n_features + 1))
        ones = np.ones(len(chunk))
        sparse = {
            "features": features,
            "starts": starts,
            "rows": rows,
            "umis": chunk[rows, columns],
            "depths": ones,
        }
        return Columns(
            block=offset,
            unit_cells=n_cells,
            cell_ids=ones,
            model=Columns(feature=features),
            **sparse,
        )

    def record_peak_and_solve(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        peak_memory_ratios.append(tracemalloc.get_traced_memory()[1] / gram.nbytes)
        return leading_eigenpairs(gram, 3)

    blocks = [make_block(offset) for offset in range(0, n_cells, 400)]
    peak_memory_ratios = []
    tracemalloc.start()
    (fit,) = _fit_in_single_task(
        iter(blocks), lambda counts, *_: counts, record_peak_and_solve
    )
    tracemalloc.stop()

    eigenvalues, eigenvectors = np.linalg.eigh(counts.T @ counts)
    np.testing.assert_allclose(fit["eigenvalues"][0], eigenvalues[:-4:-1], rtol=1e-10)
    np.testing.assert_allclose(
        np.abs(fit["loadings"][0]), np.abs(eigenvectors[:, :-4:-1]), atol=1e-9
    )
    assert peak_memory_ratios[0] < 1.8
