"""Test helper for collecting Spark shuffle write metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle writes for jobs in the ``with`` block; ``n_bytes`` and ``n_rows`` are set on exit."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics.n_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.n_rows = sum(stage.shuffleWriteRecords() for stage in stages)
