"""Execution helpers shared by all jobs: materialization, bounded collects and skew-safe joins."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, cached_property
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from cytoweave.functions.columns import get_type_ddl
from cytoweave.scratch import register_scratch_path

MAX_MODEL_ROWS = 1_000_000
MAX_CONSTANT_BYTES = 400
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
SKEW_SAMPLE = 0.01
MIN_HOT_KEY_SAMPLE_ROWS = 8
LOCAL_TASKS_PER_CORE = 4

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediates that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def _get_temp_dir(master: str) -> str:
    if not _is_local(master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="cytoweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    The result survives executor loss, supports column pruning and gives the planner accurate size statistics.
    Set `rows_per_file` for multi-megabyte rows, since Parquet buffers and reads a hundred or more rows at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    register_scratch_path(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], rows_per_file: int = 0, is_hashed: bool = False
) -> DataFrame:
    """Materialize a DataFrame bucketed by `keys`, so joins and aggregations on those keys don't shuffle it.

    Spark only supports bucketing for catalog tables, so the files are registered under a unique table name that is
    dropped once the DataFrame is resolved. The repartition before the write is skipped if `rows_per_file` is set,
    since rows that large justify a file each, or if `is_hashed` indicates that `df` is already hash-partitioned by
    `keys` into a multiple of `task_count` partitions.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "table")
    n_buckets = task_count(spark)
    partitioned_df = (
        df if rows_per_file or is_hashed else df.repartition(n_buckets, *keys)
    )
    writer = partitioned_df.write.bucketBy(n_buckets, *keys)
    writer.saveAsTable(
        table_name, "parquet", path=path, maxRecordsPerFile=rows_per_file
    )
    register_scratch_path(path)
    try:
        return spark.table(table_name).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions. Prefer to `materialize` for tiny tables or very wide rows."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    register_scratch_path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_MODEL_ROWS
) -> list[Row]:
    """Collect a DataFrame to the driver, raising ValueError if it has more than `limit` rows.

    Intended for tables that scale with the number of genes or labels, not the number of cells.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage. AQE sizes partitions by bytes and would use too few."""
    sc = spark.sparkContext
    n_tasks = max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Cap only in local mode: a cluster may scale out, but one machine gains nothing from far more tasks than cores.
    return (
        min(n_tasks, LOCAL_TASKS_PER_CORE * sc.defaultParallelism)
        if _is_local(sc.master)
        else n_tasks
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps in parallel threads and return their results in submission order."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def lazy_once(step: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe, memoized wrapper that runs `step` on the first call and shares its result.

    The step's intermediates belong to the `scratch_space` in which the wrapper was created, not the first caller's.
    """
    cached_step = cache(step)
    lock = threading.Lock()
    captured_context = copy_context()

    def get_result() -> Any:
        with lock:
            return captured_context.run(cached_step)

    return get_result


def attach(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Materialize `table` and join it to `df`, using a broadcast join if it fits and a skew-safe join otherwise."""
    materialized_df = materialize(table)
    if fits_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), list(keys), how)
    return join_skewed(df, materialized_df, keys, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the estimated in-memory size is within `MAX_BROADCAST_BYTES`. `table` should be cheap to scan."""
    return (
        table.agg(F.sum(_estimate_byte_size(F.struct("*"), table.schema))).first()[0]
        or 0
    ) <= MAX_BROADCAST_BYTES


def join_skewed(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Shuffle join `df` with `table`, salting hot keys to spread them across several tasks.

    A key is hot if it has more rows in a sample of `df` than the per-task average, so hot keys never outnumber tasks.
    Only their rows in `table` are replicated. Sampling affects partitioning, never the join result. Streaming
    DataFrames can't be sampled and are joined without salting.
    """
    # Cast to the same types so both sides agree on the hot keys: equal numbers of different types hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(get_type_ddl(df, name)) for name in keys)
    )
    n_tasks, top_key_counts = task_count(df.sparkSession), {}
    if not df.isStreaming:
        key_counts_df = (
            df.select(key_hash.alias("key"))
            .sample(SKEW_SAMPLE, seed=0)
            .rollup("key")
            .count()
        )
        top_key_counts = dict(
            key_counts_df.orderBy(F.desc("count"), "key").take(n_tasks + 1)
        )
    skew_threshold = max(top_key_counts.pop(None, 0) / n_tasks, MIN_HOT_KEY_SAMPLE_ROWS)
    hot_keys = [
        hash_value
        for hash_value, n_rows in top_key_counts.items()
        if n_rows > skew_threshold
    ]
    if not hot_keys:
        return df.join(table, list(keys), how)
    n_salts = F.when(
        key_hash.isin(hot_keys),
        math.ceil(max(top_key_counts.values()) / skew_threshold),
    ).otherwise(1)
    deterministic_cols = [
        f"`{field.name}`" for field in df.schema if _is_exact_type(field.dataType)
    ]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*deterministic_cols), n_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _is_exact_type(kind: DataType) -> bool:
    """Check whether values of this type are bit-identical on task retry, as salts require. Float sums may differ."""
    if isinstance(kind, StructType):
        return all(_is_exact_type(field.dataType) for field in kind)
    return isinstance(kind, IntegralType | StringType | BinaryType | BooleanType)


def _estimate_byte_size(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value, in bytes, in an in-memory hash table of rows."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_byte_size(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.expr("0L"),
            lambda acc, x: acc + _estimate_byte_size(x, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value).cast("long")
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 16


def _collect_if_broadcastable(table: DataFrame) -> pa.Table | None:
    """Collect `table` as Arrow, or return None if it exceeds the broadcast limits. Excess data stays on executors."""
    limited_df = table.limit(MAX_BROADCAST_ROWS + 1)
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in table.schema
    ):
        arrow_table = limited_df.toArrow()
    else:
        row_bytes = _estimate_byte_size(F.struct("*"), table.schema)
        cumulative_bytes = F.sum("_bytes").over(
            Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        limited_df = limited_df.withColumn("_bytes", row_bytes).withColumn(
            "_fits", cumulative_bytes <= MAX_BROADCAST_BYTES
        )
        arrow_table = limited_df.select(
            [
                F.when(F.col("_fits"), F.col(f"`{name}`")).alias(name)
                for name in limited_df.columns
            ]
        ).toArrow()
        if arrow_table["_fits"].null_count:
            return None
        arrow_table = arrow_table.select(table.columns)
    return (
        arrow_table
        if len(arrow_table) <= MAX_BROADCAST_ROWS
        and arrow_table.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


class Extent(NamedTuple):
    least: int
    most: int
    total: int


class Lookup:
    """A narrow lookup table with one row per key, for joining to data with potentially skewed keys.

    The table is computed eagerly and its size determines the join strategy: tiny tables are inlined as literals,
    tables within `MAX_BROADCAST_ROWS` and `MAX_BROADCAST_BYTES` are broadcast, and larger ones are materialized and
    joined with `join_skewed`. No strategy sends all rows of a hot key to one task. A table without keys must have a
    single row.

    A table that exceeds the limits is recomputed for materialization. Set `expect_large` to materialize it up front.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], expect_large: bool = False
    ) -> None:
        self.keys = list(keys)
        table = materialize(table) if expect_large else table
        self._rows = _collect_if_broadcastable(table)
        self._source = (
            table if self._rows is not None or expect_large else materialize(table)
        )

    @cached_property
    def table(self) -> DataFrame:
        source_df = self._source
        return (
            source_df
            if self._rows is None
            else source_df.sparkSession.createDataFrame(self._rows, source_df.schema)
        )

    @property
    def is_empty(self) -> bool:
        return self._rows is not None and len(self._rows) == 0

    def extent(self, column: str) -> Extent:
        """Return the min, max and sum of a count column, or zeros if the table is empty."""
        if self._rows is None:
            return Extent(
                *self._source.agg(F.min(column), F.max(column), F.sum(column)).first()
            )
        values = self._rows[column].to_pylist() or [0]
        return Extent(min(values), max(values), sum(values))

    def attach(
        self, df: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join the lookup table's columns to `df` on the lookup keys."""
        if self._rows is None:
            return join_skewed(df, self.table, self.keys, how)
        if self.keys and self._rows.nbytes > MAX_CONSTANT_BYTES:
            return df.join(F.broadcast(self.table), self.keys, how)
        matched_df = df.withColumn("_match", self._constant_match)
        matched_df = (
            matched_df if how == "left" else matched_df.filter("_match IS NOT NULL")
        )
        lookup_cols = (
            f"_match.{name}"
            for name in self._rows.column_names
            if name not in self.keys
        )
        return matched_df.selectExpr(
            *(f"`{name}`" for name in dict.fromkeys(self.keys + df.columns)),
            *lookup_cols,
        )

    @cached_property
    def _constant_match(self) -> Column:
        """An expression that returns the matching row as a struct, without a join."""
        if self._rows.nbytes > MAX_CONSTANT_BYTES:
            return self.table.select(F.struct("*")).scalar()
        rows = self._rows.to_pylist()
        schema = self._source.schema.toNullable()
        values = _literal(rows).cast(ArrayType(schema))
        if not self.keys:
            return values[0]
        keys = _literal([{key: row[key] for key in self.keys} for row in rows])
        keys = keys.cast(ArrayType(StructType([schema[key] for key in self.keys])))
        return F.map_from_arrays(keys, values)[F.struct(*self.keys)]


def _literal(value: Any) -> Column:
    if isinstance(value, dict):
        return F.struct(*map(_literal, value.values()))
    return F.array(*map(_literal, value)) if isinstance(value, list) else F.lit(value)
