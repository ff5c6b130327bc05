"""Write sets of Parquet tables as atomic, versioned snapshots.

Each snapshot is written to a new numbered subdirectory (``v00001`` and so on) and committed by writing
``manifest.json``. A subdirectory without a manifest is an interrupted write and is ignored. Nothing is ever overwritten
or deleted, so a job can read a store while writing its next version and can be stopped safely at any time. A store
supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, takewhile
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytoweave.runtime import collect_bounded, run_concurrently, new_scratch_path
from cytoweave.sources.tables import require_columns

MANIFEST_FILE = "manifest.json"
VERSION_COL = "saved_version"
COMPACTION_RATIO = 4
CELL_PARTITION_COL = "cell_part"
N_CELL_PARTITIONS = 32
IDS_PER_RANGE = 1024
N_ID_BINS = 4096
MAX_ID_RANGES = 32

Tables = Mapping[str, DataFrame]

_EMPTY_UPSERT_STATE = {"live": [], "deliveries": []}


class IncompleteSnapshotError(RuntimeError):
    """Raised when a store has no committed snapshot, or a committed snapshot is missing files."""


class HadoopFileSystem:
    """Minimal wrapper around the Hadoop FileSystem that a path resolves to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, so other libraries resolve it as Spark does."""
        return self._system.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path without scheme or host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def names(self, directory: str) -> list[str]:
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def size(self, directory: str) -> int | None:
        return (
            self._system.getContentSummary(self._path(directory)).getLength()
            if self.exists(directory)
            else None
        )

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, path: str, content: Any) -> None:
        """Write JSON atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}.")


def list_file_fingerprints(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data file at or under `paths`: its ``file_path`` and a ``stamp`` that changes when it is rewritten."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path", "xxhash64(path, length, modificationTime) AS stamp"
    )


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a set of tables."""

    spark: SparkSession
    path: str
    manifest: Mapping[str, Any]

    @property
    def properties(self) -> Mapping[str, Any]:
        return self.manifest["properties"]

    @property
    def n_bytes(self) -> int:
        return sum(entry["bytes"] or 0 for entry in self.manifest["tables"].values())

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.manifest["tables"][name]["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.manifest["tables"]}

    def validated(self) -> Snapshot:
        """Validate each table's size and schema against the manifest and return this snapshot."""
        run_concurrently(
            self.spark,
            *(partial(self._validate, name) for name in self.manifest["tables"]),
        )
        return self

    def _validate(self, name: str) -> None:
        entry = self.manifest["tables"][name]
        path = f"{self.path}/{name}"
        size = HadoopFileSystem(self.spark, path).size(path)
        if size:
            data_fields = [
                field
                for field in StructType.fromJson(entry["schema"])
                if field.name != entry["partition"]
            ]
            require_columns(
                self.spark.read.parquet(path), StructType(data_fields), path
            )
        if size != entry["bytes"]:
            raise IncompleteSnapshotError(
                f"{path} should hold {entry['bytes']} bytes but holds {size}."
            )


class SnapshotStore:
    """A directory of versioned snapshots, where the latest committed snapshot is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)

    def next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def version(self, version: int) -> Snapshot | None:
        path = self._version_path(version)
        is_committed = self._files.exists(f"{path}/{MANIFEST_FILE}")
        return (
            Snapshot(self.spark, path, self._files.read_json(f"{path}/{MANIFEST_FILE}"))
            if is_committed
            else None
        )

    def find_latest(self) -> Snapshot | None:
        return next(
            filter(None, map(self.version, sorted(self._numbers(), reverse=True))), None
        )

    def latest(self) -> Snapshot:
        snapshot = self.find_latest()
        if snapshot is None:
            raise IncompleteSnapshotError(f"{self.path} holds no finished save.")
        return snapshot

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions, committed or not, that the latest snapshot no longer references."""
        latest = self.latest()
        live_paths = set(map(self._version_path, latest.properties.get("live", ())))
        earlier_paths = takewhile(
            lambda path: path != latest.path,
            map(self._version_path, sorted(self._numbers())),
        )
        return [path for path in earlier_paths if path not in live_paths]

    def write(
        self,
        tables: Tables,
        properties: Mapping[str, Any] | None = None,
        partition: str | None = None,
        derived: Callable[[Snapshot], Tables] | None = None,
    ) -> Snapshot:
        """Write tables concurrently and commit them as a new snapshot.

        Args:
            properties: additional metadata to record in the manifest.
            partition: the partition column, applied to the tables that have it.
            derived: builds additional tables from the written copies of `tables`, which avoids recomputing them.
        """
        path = self._version_path(self.next_number())
        manifest = {
            "properties": properties or {},
            "tables": self._write_tables(tables, path, partition),
        }
        if derived is not None:
            manifest["tables"] |= self._write_tables(
                derived(Snapshot(self.spark, path, manifest)), path, partition
            )
        self._files.publish_json(f"{path}/{MANIFEST_FILE}", manifest)
        return Snapshot(self.spark, path, manifest)

    def _write_tables(
        self, tables: Tables, path: str, partition: str | None
    ) -> dict[str, Any]:
        writes = (
            partial(self._write_table, df, f"{path}/{name}", partition)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def _write_table(
        self, df: DataFrame, path: str, partition: str | None
    ) -> dict[str, Any]:
        if partition in df.columns and len(df.columns) > 1:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            rebalanced = df.hint("rebalance", partition)
            rebalanced = (
                rebalanced.sortWithinPartitions(CELL_PARTITION_COL, "cell_id")
                if partition == CELL_PARTITION_COL
                else rebalanced
            )
            rebalanced.write.partitionBy(partition).parquet(path)
        else:
            partition = None
            df.write.parquet(path)
        return {
            "schema": df.schema.jsonValue(),
            "partition": partition,
            "bytes": self._files.size(path),
        }

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._files.names(self.path)
            if re.fullmatch(r"v\d+", name)
        ]

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:05d}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output`, or a new path in the session's shared scratch directory if it is None."""
    return new_scratch_path(spark, "output") if output is None else str(output)


def save_tables(output: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    """Save tables atomically and return DataFrames that read the saved copies."""
    spark = next(iter(tables.values())).sparkSession
    return (
        SnapshotStore(spark, resolve_output_dir(spark, output)).write(tables).tables()
    )


def load_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Validate and load the tables of the latest committed snapshot under `path`."""
    return SnapshotStore(spark, path).latest().validated().tables()


class UpsertFolder:
    """Merge-on-read tables updated in batches, each of which writes only its changed rows as a delta.

    `merge` resolves the rows of all deltas, tagged with `VERSION_COL`, into the current tables. Once `max_deltas`
    snapshots are live, the next write compacts the recent ones to keep reads fast; an older snapshot is rewritten only
    when the later ones total at least 1 / `COMPACTION_RATIO` of its size. If only recent batches can be replayed, set
    `remembered` to limit how many batch names are retained for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[Tables], Tables],
        partition: str | None = None,
        max_deltas: int = 16,
        remembered: int | None = None,
    ) -> None:
        self.folder = SnapshotStore(spark, path)
        self.merge = merge
        self.partition = partition
        self.max_deltas = max_deltas
        self.remembered = remembered

    def deliveries(self) -> set[str]:
        """Return the retained names of the batches applied to the current tables."""
        return set(self._state()["deliveries"])

    def is_empty(self) -> bool:
        return not self._state()["live"]

    def apply(self, changes: Tables, *names: str, start_over: bool = False) -> None:
        """Atomically upsert one batch of changes into all tables, unless any of its `names` was already applied.

        If `start_over` is set, the batch replaces all earlier batches.
        """
        state = _EMPTY_UPSERT_STATE if start_over else self._state()
        if not set(names).isdisjoint(state["deliveries"]):
            return
        version, live_versions = self.folder.next_number(), state["live"]
        tables = {
            name: df.withColumn(VERSION_COL, F.lit(version))
            for name, df in changes.items()
        }
        if len(live_versions) >= self.max_deltas:
            sizes = [self.folder.version(version).n_bytes for version in live_versions]
            compact_from = len(live_versions) - 1
            while compact_from and sizes[compact_from - 1] <= COMPACTION_RATIO * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            tables, live_versions = (
                self.merge(
                    self._stack([*self._saved(live_versions[compact_from:]), tables])
                ),
                live_versions[:compact_from],
            )
        applied_names = [*state["deliveries"], *names][-(self.remembered or 0) :]
        self.folder.write(
            tables,
            {"live": [*live_versions, version], "deliveries": applied_names},
            self.partition,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current tables, merged from all live deltas."""
        deltas = self._saved(self.folder.latest().properties["live"])
        current = deltas[0] if len(deltas) == 1 else self.merge(self._stack(deltas))
        return {name: df.drop(VERSION_COL) for name, df in current.items()}

    def _state(self) -> Mapping[str, list]:
        latest = self.folder.find_latest()
        return _EMPTY_UPSERT_STATE if latest is None else latest.properties

    def _saved(self, versions: Sequence[int]) -> list[Tables]:
        return [self.folder.version(version).tables() for version in versions]

    @staticmethod
    def _stack(deltas: Sequence[Tables]) -> Tables:
        return {
            name: reduce(DataFrame.unionByName, (delta[name] for delta in deltas))
            for name in deltas[-1]
        }


def cell_partition_expr() -> Column:
    """Build `CELL_PARTITION_COL` for per-cell tables. Nearby ids, such as one sample's, span few partitions."""
    return (
        F.pmod(F.floor(F.col("cell_id") / IDS_PER_RANGE), F.lit(N_CELL_PARTITIONS))
        .cast("int")
        .alias(CELL_PARTITION_COL)
    )


def prune_partitions(
    stored: DataFrame, changes: DataFrame, partition: str
) -> DataFrame:
    """Filter `stored` to the `partition` values present in `changes`. Files of other partitions are never opened."""
    affected_partitions = collect_bounded(
        changes.select(partition).distinct(), "partitions"
    )
    return stored.filter(
        F.col(partition).isin([value for (value,) in affected_partitions])
    )


def prune_by_cell_ids(stored: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter `stored` to the partitions and id ranges of `cells`. The result may also include rows with nearby ids.

    Both inputs must have `CELL_PARTITION_COL` and ``cell_id``. Files are sorted by id, so Parquet skips pages outside
    the ranges from `compute_id_ranges`. The page count grows with the table while the partition count is fixed, so a
    batch that touches every partition still reads only the id ranges that contain its cells.
    """
    range_filters = (
        F.col("cell_id").between(*bounds) for bounds in compute_id_ranges(cells)
    )
    return prune_partitions(stored, cells, CELL_PARTITION_COL).filter(
        reduce(or_, range_filters, F.lit(False))
    )


def compute_id_ranges(
    cells: DataFrame, max_ranges: int = MAX_ID_RANGES
) -> list[tuple[int, int]]:
    """Return at most `max_ranges` inclusive ranges that cover every ``cell_id`` and exclude the widest gaps.

    `cells` is scanned twice, so it should be cheap to compute.
    """
    min_max_aggs = F.min("cell_id").alias("least"), F.max("cell_id").alias("most")
    min_id, max_id = cells.agg(*min_max_aggs).first()
    if min_id is None:
        return []
    bin_index = F.width_bucket("cell_id", F.lit(min_id), F.lit(max_id), N_ID_BINS)
    bins = sorted(
        cells.groupBy(bin_index)
        .agg(*min_max_aggs)
        .select("least", "most")
        .dropna()
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].most - bins[i].least
    )
    boundaries = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(bins)]
    return [
        (bins[start].least, bins[end - 1].most) for start, end in pairwise(boundaries)
    ]


def merge_latest_by_key(**keys: Sequence[str]) -> Callable[[Tables], Tables]:
    """Return a merge function that keeps each key's rows from its latest version, in each named table.

    Assumes few rows per key.
    """

    def get_latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
        with_latest_version = df.withColumn(
            "_newest", F.max(VERSION_COL).over(Window.partitionBy(*key))
        )
        return with_latest_version.filter(F.col(VERSION_COL) == F.col("_newest")).drop(
            "_newest"
        )

    return lambda tables: {
        name: get_latest_rows(df, keys[name]) for name, df in tables.items()
    }


def merge_latest_partitions(index_table: str, *key: str) -> Callable[[Tables], Tables]:
    """Return a merge function where a batch overwrites, in all tables, each partition `key` in its `index_table`."""

    def merge(tables: Tables) -> Tables:
        latest_versions = (
            tables[index_table].groupBy(*key).agg(F.max(VERSION_COL).alias(VERSION_COL))
        )
        return {
            name: df.join(latest_versions, [*key, VERSION_COL], "left_semi").select(
                *df.columns
            )
            for name, df in tables.items()
        }

    return merge
