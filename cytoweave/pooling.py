"""Run supersteps over the stored blocks of a graph, which share state through aggregated *messages*.

A message belongs to a ``unit`` and ``block`` and is keyed by ``topic`` and ``key``, such as a vertex or a community.
Between supersteps, messages with the same topic and key are summed, and each block gets its own back with the totals.
A block requests a total by sending zeros. Only messages are shuffled, at most one per block, topic and key. A unit's
keys are hash-partitioned into *shards*, and a block's messages for one shard are sent as one compressed batch (the
``letter`` column).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.arrow import Columns, KernelOutput, map_cogroups, map_groups
from cytoweave.runtime import Lookup, checkpoint, materialize

BLOCK_KEY = ("unit", "block")
# Split even small units so that all input sizes use the same code path.
MIN_BLOCKS = 4
BLOCKS_PER_FILE = 16
STEPS_PER_PLAN = 9

Step = Callable[[Columns, Columns], KernelOutput]
FieldTypes = Mapping[str, type]

_MESSAGE_BATCH_SCHEMA = "n_notes bigint, letter binary"


def run_supersteps(
    blocks: DataFrame,
    messages: DataFrame | None,
    steps: Sequence[Step],
    value_schema: str,
    summed: Sequence[str],
) -> DataFrame:
    """Call each step with every block's row and messages, and return the last step's materialized messages.

    `messages` is the optional input to the first step, and `value_schema` describes a message's numeric fields besides
    its topic and key. After every step, the fields in `summed` are summed across all blocks.
    """
    schema = f"topic tinyint, key bigint, {value_schema}"
    fields = to_arrow_schema(StructType.fromDDL(schema))
    field_types = {
        field.name: np.float64 if pa.types.is_floating(field.type) else np.int64
        for field in fields
    }
    if messages is None:
        messages = blocks.limit(0).selectExpr(
            *BLOCK_KEY, f"inline(CAST(NULL AS array<struct<{schema}>>))"
        )
    n_shards = F.greatest(F.count("*") - MIN_BLOCKS + 1, F.lit(1)).alias("n_shards")
    shard_counts = Lookup(
        blocks.groupBy("unit").agg(n_shards).filter("n_shards > 1"), ["unit"]
    )
    blocks = shard_counts.attach(blocks, "left").fillna(1, ["n_shards"])
    for step_number, step in enumerate(steps, 1):
        run_step = partial(_run_superstep, step=step, kinds=field_types)
        is_last = step_number == len(steps)
        batches = map_cogroups(
            blocks,
            messages,
            BLOCK_KEY,
            run_step,
            f"shard bigint, {_MESSAGE_BATCH_SCHEMA}",
        )
        aggregate = partial(
            _aggregate_messages, kinds=field_types, summed=summed, as_rows=is_last
        )
        messages = map_groups(
            batches,
            ["unit", "shard"],
            aggregate,
            f"block bigint, {schema if is_last else _MESSAGE_BATCH_SCHEMA}",
        )
        messages = messages.drop("shard")
        if step_number % STEPS_PER_PLAN == 0 or is_last:
            messages = materialize(messages) if is_last else checkpoint(messages)
    return messages


def _run_superstep(
    block: Columns, received: Columns, step: Step, kinds: FieldTypes
) -> KernelOutput:
    incoming = (
        Columns(**_deserialize_messages(received, kinds))
        if hasattr(received, "letter")
        else received
    )
    for output in step(block, incoming):
        outgoing = {
            name: np.asarray(output[name], dtype) for name, dtype in kinds.items()
        }
        # Fibonacci hashing spreads keys of any stride across the shards.
        shards = (
            outgoing["key"].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
        ).view(np.int64) % block.n_shards[0]
        order = np.argsort(
            shards.astype(np.min_scalar_type(block.n_shards[0])), kind="stable"
        )
        for shard, rows in enumerate(
            np.split(order, np.cumsum(np.bincount(shards))[:-1])
        ):
            if len(rows):
                yield {"shard": shard, **_serialize_messages(outgoing, rows)}


def _aggregate_messages(
    letters: Columns, kinds: FieldTypes, summed: Sequence[str], as_rows: bool
) -> KernelOutput:
    messages = _deserialize_messages(letters, kinds)
    group_ids = (
        pd.factorize(messages["key"])[0] * (messages["topic"].max() + 1)
        + messages["topic"]
    )
    for name in summed:
        sums = np.zeros(group_ids.max() + 1, kinds[name])
        np.add.at(sums, group_ids, messages[name])
        messages[name] = sums[group_ids]
    for block, end, n_messages in zip(
        letters.block, np.cumsum(letters.n_notes), letters.n_notes
    ):
        rows = slice(end - n_messages, end)
        yield {
            "block": block,
            **(
                {name: messages[name][rows] for name in kinds}
                if as_rows
                else _serialize_messages(messages, rows)
            ),
        }


def _serialize_messages(
    messages: Mapping[str, np.ndarray], rows: np.ndarray | slice
) -> dict:
    """Serialize the selected messages as one compressed batch.

    Keys are delta-encoded and all columns are byte-shuffled, which produces long runs of zeros.
    """
    columns = [
        np.diff(column[rows], prepend=0) if name == "key" else column[rows]
        for name, column in messages.items()
    ]
    byte_planes = np.stack(
        [column.view(np.uint8).reshape(-1, 8).T for column in columns]
    )
    return {
        "n_notes": byte_planes.shape[2],
        "letter": pa.array([pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)]),
    }


def _deserialize_messages(letters: Columns, kinds: FieldTypes) -> dict[str, np.ndarray]:
    messages = {
        name: np.empty(letters.n_notes.sum(), dtype) for name, dtype in kinds.items()
    }
    for payload, end, n_messages in zip(
        letters.letter, np.cumsum(letters.n_notes), letters.n_notes
    ):
        buffer = pa.decompress(payload, len(kinds) * 8 * n_messages, "zstd")
        rows = slice(end - n_messages, end)
        for column, byte_planes in zip(
            messages.values(),
            np.frombuffer(buffer, np.uint8).reshape(-1, 8, n_messages),
        ):
            column[rows].view(np.uint8).reshape(-1, 8)[:] = byte_planes.T
        messages["key"][rows] = np.cumsum(messages["key"][rows])
    return messages
