"""Streams must reach the batch result however their rows are split, ordered, replayed or interrupted."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cytoweave.queries import streams_sql
from cytoweave.sources.store import UpsertFolder
from cytoweave.sources.tables import read_tables, stream_table
from cytoweave.streaming import monitors
from tests.compare import assert_same_rows, run_sql

STREAMS = {
    monitors.cell_quality: (
        "droplet_counts",
        ["droplets", "genes"],
        streams_sql.CELL_QC_STATUS,
    ),
    monitors.gene_moments: (
        "droplet_counts",
        ["droplets", "genes"],
        streams_sql.DETECTED_GENE_MOMENTS,
    ),
    monitors.daily_yield: ("droplet_counts", [], streams_sql.DAILY_YIELD),
    monitors.cell_annotations: (
        "cell_notes",
        ["droplets"],
        streams_sql.CURRENT_ANNOTATIONS,
    ),
    monitors.bead_depth_grid: ("bead_counts", ["beads"], streams_sql.GRID_DEPTHS),
}


@pytest.mark.parametrize("monitor", STREAMS, ids=lambda monitor: monitor.__name__)
def test_shuffled_batches_with_a_stop_between_saving_and_committing(
    spark, awkward_dir, tmp_path, monkeypatch, monitor
):
    name, static, sql = STREAMS[monitor]
    rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
    inbox = tmp_path / f"{name}.parquet"
    output = tmp_path / "out"
    deliveries = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
    inbox.mkdir()
    stream = monitor(
        stream_table(spark, str(tmp_path), name, files_per_batch=1),
        *read_tables(spark, awkward_dir, *static),
    )
    assert stream.catch_up(output).isEmpty()

    pq.write_table(rows.take(deliveries[0]), inbox / "0.parquet")
    assert not stream.catch_up(output).isEmpty()

    def save_and_stop(*arguments, save=UpsertFolder.apply):
        save(*arguments)
        raise RuntimeError("stopped")

    pq.write_table(rows.take(deliveries[1]), inbox / "1.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertFolder, "apply", save_and_stop)
        stream.catch_up(output)

    pq.write_table(rows.take(deliveries[2]), inbox / "2.parquet")
    assert_same_rows(stream.catch_up(output), run_sql(sql, awkward_dir))
