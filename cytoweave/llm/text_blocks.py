"""Process text in blocks of a few megabytes, which are read once and stored as compressed numeric arrays.

Each block assigns local ids to its distinct words and receives corpus-wide statistics only for those words, so the full
vocabulary never has to fit on a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.arrow import KernelOutput, to_batch
from cytoweave.llm.words import PIECE_BYTES, pieces, map_text_batches
from cytoweave.runtime import materialize

BLOCK_BYTES = 16 << 20
BLOCKS_PER_FILE = 8


def materialize_text_blocks(
    texts: DataFrame,
    kernel: Callable[[Iterator[pa.Table]], KernelOutput],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Materialize the output of `map_text_blocks` as a table in the shared scratch directory."""
    return materialize(
        map_text_blocks(texts, kernel, schema, block_bytes), BLOCKS_PER_FILE
    )


def map_text_blocks(
    texts: DataFrame,
    kernel: Callable[[Iterator[pa.Table]], KernelOutput],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `kernel` to each partition's ``text`` blocks and add a ``block`` id, stable only once materialized."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches):
        return (
            to_batch(output, arrow_schema)
            for output in kernel(_coalesce_batches(batches, block_bytes))
        )

    # Move the partition id to the low bits so that blocks from adjacent partitions are assigned to different tasks.
    blocks = map_text_batches(texts, apply_kernel, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return blocks.withColumn("block", F.expr("(block << 31) + (block >> 33)"))


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in pieces(batches, min(PIECE_BYTES, block_bytes)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
