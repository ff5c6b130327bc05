"""Run NumPy kernels on bounded chunks of a DataFrame, using Arrow for data transfer.

A kernel receives columns as attributes and yields dictionaries of output columns. Types map as follows:

* a primitive column is a 1-D array; a scalar in the output is repeated for every row;
* an ``array`` column is a 2-D array; the output may also be a list of 1-D arrays or a `to_list_array` result;
* a ``binary`` column stores dense doubles, which is much cheaper than ``array<double>`` for large matrices;
* a ``map`` column is passed as its distinct ``keys`` plus the ``row``, ``key_no`` and ``value`` of each entry;
* an Arrow array in the output is passed through;
* in a packed row, the `ARRAYS` column (see `packed`) is deserialized and each array is exposed as an attribute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cytoweave.functions.columns import get_schema_ddl
from cytoweave.runtime import task_count

Columns = SimpleNamespace
KernelOutput = Iterable[Mapping[str, Any]]

CHUNK_ROWS = 500_000
BATCH_ROWS = 512
ARRAYS = "arrays"


class TaskPlacement(NamedTuple):
    """A task count and an expression over the grouping keys that assigns each group to a task."""

    n_tasks: int
    task: Column


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an ``array`` column by splitting `values` into consecutive rows of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_single_row_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap `values` in a single-row ``array`` column."""
    return to_list_array(values, np.array([len(values)]))


def packed(**arrays: np.ndarray | pa.Array) -> pa.Array:
    """Serialize named arrays of arbitrary lengths into a single compressed ``binary`` value."""
    batch = pa.record_batch(
        {name: to_single_row_list_array(values) for name, values in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return pa.array([sink.getvalue().to_pybytes()])


def unpack_arrays(value: bytes) -> dict[str, pa.Array]:
    """Deserialize a value produced by `packed` into its named arrays."""
    batch = pa.ipc.open_stream(
        value, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].values for name in batch.column_names}


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], KernelOutput], schema: str
) -> DataFrame:
    """Apply `kernel` to batches of up to `BATCH_ROWS` consecutive rows, without repartitioning."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    batch_size = BATCH_ROWS

    def apply_kernel(batches):
        slices = (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        )
        return (
            to_batch(output, arrow_schema)
            for batch_slice in slices
            for output in kernel(batch_slice)
        )

    return df.mapInArrow(apply_kernel, schema)


def map_rows(
    df: DataFrame, kernel: Callable[[Iterator[Columns]], KernelOutput], schema: str
) -> DataFrame:
    """Apply `kernel` to an iterator over each partition's packed rows, such as blocks of cells."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches):
        return (to_batch(output, arrow_schema) for output in kernel(_rows(batches)))

    return df.mapInArrow(apply_kernel, schema)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.Table], KernelOutput],
    schema: str,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply `kernel` to Arrow tables of about min(`CHUNK_ROWS`, `max_rows`) consecutive rows, without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    chunk_rows = min(CHUNK_ROWS, max_rows)

    def apply_kernel(batches):
        for chunk in _iter_chunks(batches, chunk_rows):
            yield from (to_batch(output, arrow_schema) for output in kernel(chunk))
        # The Python worker is reused, and memory retained by Arrow's pool is unavailable to NumPy.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, schema)


def pack_parcels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack many narrow numeric rows into one compressed ``parcel`` per chunk and group to reduce shuffle size.

    Values must not be null. Use `unpack_parcels` in a kernel to restore the rows.
    """
    names = [name for name in df.columns if name not in keys]

    def pack_chunk(chunk: pa.Table) -> KernelOutput:
        groups = chunk.group_by(list(keys), use_threads=False).aggregate(
            [(name, "list") for name in names]
        )
        for row in range(len(groups)):
            parcel = packed(
                **{name: groups[f"{name}_list"][row].values for name in names}
            )
            yield {**{key: groups[key][row].as_py() for key in keys}, "parcel": parcel}

    return map_chunks(df, pack_chunk, f"{get_schema_ddl(df, keys)}, parcel binary")


def unpack_parcels(group: Columns, *names: str) -> Columns:
    """Return a group of `pack_parcels` output with the named columns unpacked and added. The group may be empty."""
    parcels = [unpack_arrays(parcel) for parcel in group.parcel]
    columns = {
        name: np.concatenate([parcel[name] for parcel in parcels] or [np.zeros(0, int)])
        for name in names
    }
    return Columns(**vars(group), **columns)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Columns], KernelOutput],
    schema: str,
    placement: TaskPlacement | None = None,
) -> DataFrame:
    """Apply `kernel` to each group and add the grouping keys to its output. The caller must bound the group size."""
    spark_schema, arrow_schema = _build_keyed_schemas(df, keys, schema)

    def apply_kernel(key, table):
        return pa.Table.from_batches(
            _to_keyed_batches(
                kernel(_to_numpy_columns(table)), keys, key, arrow_schema
            ),
            arrow_schema,
        )

    return _group_by_task(df, keys, placement).applyInArrow(apply_kernel, spark_schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Iterator[Columns]], KernelOutput],
    schema: str,
) -> DataFrame:
    """Stream each group's packed rows through `kernel`, so that a group never has to fit in memory."""
    spark_schema, arrow_schema = _build_keyed_schemas(df, keys, schema)

    def apply_kernel(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_keyed_batches(kernel(_rows(batches)), keys, key, arrow_schema)

    return _group_by_task(df, keys).applyInArrow(apply_kernel, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Columns, Columns], KernelOutput],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each bounded group of `left` and the matching group of `right`, which may be empty."""
    return _apply_cogrouped(
        left, right, keys, kernel, schema, lambda df: _group_by_task(df, keys)
    )


def map_bucketed_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: Callable[[Columns, Columns], KernelOutput],
    schema: str,
) -> DataFrame:
    """Like `map_cogroups`, but `left` comes from `materialize_bucketed`, so only `right` is shuffled."""
    return _apply_cogrouped(
        left, right, [key], kernel, schema, lambda df: df.groupBy(key)
    )


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Columns, Columns], KernelOutput],
    schema: str,
    group_by: Callable[[DataFrame], GroupedData],
) -> DataFrame:
    spark_schema, arrow_schema = _build_keyed_schemas(left, keys, schema)

    def apply_kernel(key, left_table, right_table):
        outputs = (
            kernel(_to_numpy_columns(left_table), _to_numpy_columns(right_table))
            if len(left_table)
            else ()
        )
        return pa.Table.from_batches(
            _to_keyed_batches(outputs, keys, key, arrow_schema), arrow_schema
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.toDF(*right.columns)
    return (
        group_by(left).cogroup(group_by(right)).applyInArrow(apply_kernel, spark_schema)
    )


def _group_by_task(
    df: DataFrame, keys: Sequence[str], placement: TaskPlacement | None = None
) -> GroupedData:
    n_tasks, task = placement or _round_robin_placement(
        keys, task_count(df.sparkSession)
    )
    partitioned_df = df.withColumn("_task", task.cast("int")).repartitionById(
        n_tasks, "_task"
    )
    # Spark sorts fastest on the first grouping column, so put the most granular key first.
    return partitioned_df.groupBy(*reversed(keys), "_task")


def _round_robin_placement(keys: Sequence[str], n_tasks: int) -> TaskPlacement:
    """Assign groups to tasks round-robin by the last (integer) key, since hash partitioning often collides."""
    *outer_keys, last_key = (f"`{key}`" for key in keys)
    task_offset = f"hash({', '.join([*outer_keys, f'floor({last_key} / {n_tasks})'])}) % {n_tasks}"
    return TaskPlacement(
        n_tasks, F.expr(f"pmod({task_offset} + {last_key} % {n_tasks}, {n_tasks})")
    )


def _build_keyed_schemas(
    df: DataFrame, keys: Sequence[str], schema: str
) -> tuple[StructType, pa.Schema]:
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    spark_schema = StructType(key_fields + StructType.fromDDL(schema).fields)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_keyed_batches(
    outputs: KernelOutput, keys: Sequence[str], key: tuple, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    key_values = {name: value.as_py() for name, value in zip(reversed(keys), key)}
    return (to_batch({**key_values, **output}, schema) for output in outputs)


def _to_numpy_columns(table: pa.Table) -> Columns:
    return Columns(
        **{name: _to_numpy(table[name].combine_chunks()) for name in table.column_names}
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for index in range(len(batch)):
            row = {name: batch[name][index] for name in batch.column_names}
            payload = row.pop(ARRAYS, pa.NA).as_py()
            arrays = (
                {
                    name: _to_numpy(values)
                    for name, values in unpack_arrays(payload).items()
                }
                if payload
                else {}
            )
            yield Columns(
                **{name: _to_value(value) for name, value in row.items()}, **arrays
            )


def _to_value(scalar: pa.Scalar) -> Any:
    if scalar.is_valid and isinstance(scalar, pa.ListScalar):
        return _to_numpy(scalar.values)
    if scalar.is_valid and (
        pa.types.is_binary(scalar.type) or pa.types.is_large_binary(scalar.type)
    ):
        return np.require(np.frombuffer(scalar.as_buffer()), requirements="A")
    return scalar.as_py()


def _to_numpy(column: pa.Array) -> Any:
    if pa.types.is_struct(column.type):
        return Columns(
            **{
                field.name: _to_numpy(child)
                for field, child in zip(column.type, column.flatten())
            }
        )
    if pa.types.is_map(column.type):
        offsets = column.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        row_indices = np.repeat(np.arange(len(column)), np.diff(offsets))
        keys = column.keys[entries].dictionary_encode()
        values = _to_numpy(column.items[entries])
        return Columns(
            keys=_to_numpy(keys.dictionary),
            row=row_indices,
            key_no=keys.indices.to_numpy(),
            value=values,
        )
    if pa.types.is_list(column.type):
        return _to_numpy(column.flatten()).reshape(
            len(column), -1 if len(column) else 0
        )
    return column.to_numpy(zero_copy_only=False)


def to_batch(output: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a dictionary of kernel output columns to a record batch."""
    array_types = (np.ndarray, list, pa.Array)
    n_rows = next(
        (len(value) for value in output.values() if isinstance(value, array_types)), 1
    )
    arrays = []
    for field in schema:
        value = output[field.name]
        if not isinstance(value, array_types):
            value = pa.repeat(pa.scalar(value, field.type), n_rows)
        elif pa.types.is_binary(field.type) and not isinstance(value, pa.Array):
            value = [np.asarray(matrix, np.float64).tobytes() for matrix in value]
        elif isinstance(value, np.ndarray) and value.ndim == 2:
            value = to_list_array(value.ravel(), np.full(len(value), value.shape[1]))
        arrays.append(
            value.cast(field.type)
            if isinstance(value, pa.Array)
            else pa.array(value, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
