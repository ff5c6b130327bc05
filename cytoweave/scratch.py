"""Lifecycle management for intermediate tables in the shared scratch directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


class ScratchGroup:
    """A group of intermediates that are deleted together.

    Unlike `scratch_space` scopes, groups can have overlapping lifetimes, e.g. across consecutive iterations.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[ScratchGroup]:
        """Track intermediates created in this block. An enclosing `scratch_space` still deletes any not released."""
        n_existing = len(self._made)
        token = _made.set(self._made)
        try:
            yield self
        finally:
            _made.reset(token)
            for path in self._made[n_existing:]:
                register_scratch_path(path)

    def release(self) -> None:
        while self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete intermediates created in this block on exit. Save any results you need before the block ends.

    Scopes can be nested, and steps submitted with `run_concurrently` inherit the caller's scope. Intermediates created
    outside any scope are retained.
    """
    with ScratchGroup(spark).collecting() as group:
        try:
            yield
        finally:
            group.release()


def register_scratch_path(path: str) -> None:
    """Register a newly created, uniquely named directory for cleanup by the innermost `scratch_space`."""
    if (tracked_paths := _made.get()) is not None:
        tracked_paths.append(path)
