"""An exactly-once sink that upserts each micro-batch into stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cytoweave.sources.store import Tables, UpsertFolder


@dataclass(frozen=True)
class TableStream:
    """A streaming DataFrame and the logic that upserts its micro-batches into a set of stored tables.

    The checkpoint (offsets and state) is stored in ``progress`` under the output directory, and the tables in
    ``tables``. Each batch is committed atomically with its batch id, so replaying it after a restart is idempotent.

    Attributes:
        updates: the streaming rows; for an aggregation, the groups updated by each batch.
        changes: computes the changed rows per table from a batch and the currently stored tables, if any.
        merge: merges changed rows with stored rows.
        result: selects the result from the stored tables.
        is_aggregated: whether `updates` is a stateful aggregation.
        partition: the partition column of the stored tables, which lets a batch read only the partitions it affects.
    """

    updates: DataFrame
    changes: Callable[[DataFrame, Tables | None], Tables]
    merge: Callable[[Tables], Tables]
    result: Callable[[Tables], DataFrame]
    is_aggregated: bool = True
    partition: str | None = None

    def start(self, output: str, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a trigger, it processes all available data and then stops."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark only replays the last batch, so retaining one batch id is enough.
            store = UpsertFolder(
                batch.sparkSession,
                f"{output}/tables",
                self.merge,
                self.partition,
                remembered=1,
            )
            try:
                if self.is_aggregated:
                    # Evaluating a batch commits its state, which must happen exactly once, even for a replayed batch.
                    batch.persist().count()
                store.apply(
                    self.changes(batch, None if store.is_empty() else store.tables()),
                    str(batch_id),
                )
            finally:
                batch.unpersist()

        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", f"{output}/progress"
        )
        return (
            writer.foreachBatch(upsert_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def tables(self, output: str) -> Tables:
        """Return all stored tables, which are empty if no batch has been processed yet."""
        spark = self.updates.sparkSession
        store = UpsertFolder(spark, f"{output}/tables", self.merge)
        if store.is_empty():
            return self.changes(spark.createDataFrame([], self.updates.schema), None)
        return store.tables()

    def catch_up(self, output: str) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(output).awaitTermination()
        return self.result(self.tables(output))
