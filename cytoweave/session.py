"""Spark session builders tuned for count matrix workloads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_job_session(name: str) -> SparkSession:
    """Return the active session, or create one for a job.

    Under ``spark-submit``, the master, memory and ``spark.checkpoint.dir`` come from the submit configuration.
    Otherwise, fall back to `create_local_session` with all available cores.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    # Streaming queries keep per-cell state, so use RocksDB rather than requiring it to fit in memory.
    state_store_settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER
    }
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if is_spark_submit:
        return (
            SparkSession.builder.appName(name)
            .config(map=COMMON_SETTINGS | state_store_settings)
            .getOrCreate()
        )
    return create_local_session(os.cpu_count(), **state_store_settings)


def create_local_session(
    cores: int = 8, memory: str = "12g", attempts: int = 1, **settings: str
) -> SparkSession:
    """Create a local session that splits even small files across all cores and allows `attempts` tries per task."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        # The driver and tasks run in one JVM, so disabling isolation lets them share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "128k",
        # The warehouse is unused, but by default the catalog would create it in the working directory.
        "spark.sql.warehouse.dir": tempfile.gettempdir(),
    }
    builder = SparkSession.builder.master(f"local[{cores},{attempts}]").appName(
        "cytoweave"
    )
    spark = builder.config(
        map=COMMON_SETTINGS | local_settings | settings
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
