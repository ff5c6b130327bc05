"""Small test inputs. All rows are synthetic, and the malformed text is intentional."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cytoweave import Dataset
from cytoweave.operators.counts import build_dataset
from cytoweave.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)

EDGE_CASE_FOLDERS = {
    "size line repeated": {
        "genes.tsv": "A1\tAlpha\n\n A2\tAlpha\tExtra\r\nA3\n",
        "barcodes.tsv": "AAA-1\nCCC-1\nEMPTY-1\n",
        "matrix.mtx": (
            "%%header\n\n3 3 8\n3 3 8\n% remark\n1\t1  2\r\n1 1 3\n2 2 0\n4 1 1\n1 0 1\n1 2 x\n1 2 0000000000001\n"
        ),
    },
    "bad size/line": {
        "genes.tsv": "A1\tAlpha\n",
        "barcodes.tsv": "AAA-1\n",
        "matrix.mtx": "1 1\n1 1 1\n",
    },
    "cut off": {
        "genes.tsv": "A1\tAlpha\n",
        "barcodes.tsv": "AAA-1\n",
        "matrix.mtx": "1 1 2\n1 1 1\n",
    },
    "no entries": {
        "genes.tsv": "A1\tAlpha\n",
        "barcodes.tsv": "AAA-1\n",
        "matrix.mtx": "1 1 0\n",
    },
    "only comments": {
        "genes.tsv": "A1\tAlpha\n",
        "barcodes.tsv": "AAA-1\n",
        "matrix.mtx": "%\n \n",
    },
    "only strays": {"Matrix.mtx": "1 1 1\n"},
}
EDGE_CASE_SLICE_FILES = {
    "positions.csv": "\tAAA-1,-0.5,7,extra\r\nAAA-1,1,1\nCCC-1,1234567890123,٣\nEMPTY-1\n",
    "scale_factors.json": '{"spot": 1,\r\n\n "hires": "NaN"}',
}


def make_dataset(spark: SparkSession, matrix: np.ndarray, **columns) -> Dataset:
    """Build a dataset from a cell-by-feature matrix. Cell IDs start at 0 and features are named f000, f001, etc."""
    cells = spark.createDataFrame(
        pa.table({"cell_id": np.arange(len(matrix)), **columns})
    )
    cell_idx, feature_idx = np.nonzero(matrix)
    names = pa.array([f"f{i:03d}" for i in feature_idx], pa.string())
    counts = pa.table(
        {
            "cell_id": cell_idx,
            "feature": names,
            "umis": matrix[cell_idx, feature_idx].astype(np.int64),
        }
    )
    return build_dataset(cells, spark.createDataFrame(counts))


def make_points_df(spark: SparkSession, units: Mapping[int, np.ndarray]) -> DataFrame:
    """Build a points DataFrame from one matrix per unit. Each point's ID is ``unit * 100_000 + row``."""
    rows = [
        (unit, unit * 100_000 + row, vec.tolist())
        for unit, matrix in units.items()
        for row, vec in enumerate(matrix)
    ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=["unit", "cell_id", "vec"])
    )


def make_gaussian_clusters(
    n: int, n_clusters: int, n_dims: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return points sampled from well-separated Gaussian clusters, and their cluster labels."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(n_clusters, size=n)
    return (
        5 * rng.normal(size=(n_clusters, n_dims))[labels]
        + rng.normal(size=(n, n_dims)),
        labels,
    )


def make_single_cluster(n: int, seed: int = 0) -> np.ndarray:
    """Sample one 30-dimensional Gaussian cluster with a nonzero mean and decaying variance along rotated axes."""
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(30, 30)))[0]
    return (
        np.random.default_rng(seed).normal(size=(n, 30)) * 3 / np.arange(2, 32)
    ) @ axes + 1.5


def write_edge_case_tables(source: str, target: Path) -> None:
    """Copy the input tables, adding the rows from `_make_edge_case_rows`."""
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in SCHEMAS}
    for name, rows in _make_edge_case_rows(tables).items():
        added = pa.Table.from_pylist(
            [dict(zip(tables[name].column_names, row)) for row in rows],
            tables[name].schema,
        )
        pq.write_table(
            pa.concat_tables([added, tables[name]]), target / f"{name}.parquet"
        )


def _make_edge_case_rows(tables: Mapping[str, pa.Table]) -> dict[str, list[tuple]]:
    def get_rows(name: str) -> list[tuple]:
        return [tuple(row.values()) for row in tables[name].to_pylist()]

    def copy_counts(name: str, targets: list[tuple]) -> list[tuple]:
        """Copy the counts of the existing spots or beads with the most UMIs, one to each target."""
        depths = (
            tables[name].group_by(["slice_id", "barcode"]).aggregate([("umis", "sum")])
        )
        depths = depths.sort_by([("umis_sum", "descending")])
        target_by_key = dict(
            zip(
                zip(depths["slice_id"].to_pylist(), depths["barcode"].to_pylist()),
                targets,
            )
        )
        return [
            (*target_by_key[row[:2]][:2], *row[2:])
            for row in get_rows(name)
            if row[:2] in target_by_key
        ]

    spot_slice = tables["spots"]["slice_id"][0].as_py()
    bead_slice = tables["beads"]["slice_id"][0].as_py()
    spots = [
        (spot_slice, "nan-x", NAN, 100.0, 1),
        (spot_slice, "inf-x", INF, 5000.0, 2),
        (spot_slice, "on-line", 7715.0, 5747.0, 3),
        (spot_slice, "on-corner", 7835.0, 2719.0, 6),
        *[(-3, f"same-place-{i}", 4000.0, 4000.0, 5 + i % 2) for i in range(6)],
        *[(8, f"unplaced-{i}", None, None, 4) for i in range(6)],
        (9, "alone", 3000.0, 3000.0, 13),
    ]
    beads = [
        (bead_slice, "inf-y", 900.0, -INF),
        *[(12, f"in-line-{n}", 1000.0, 1000.0 + n * n) for n in range(6)],
    ]
    latent = next(
        vec for vec in tables["atlas_cells"]["latent"].to_pylist() if vec and any(vec)
    )
    return {
        "genes": [
            (-5, "X1", "TWIN_A"),
            (9001, "X2", "TWIN-A"),
            (9002, "X3", "TWIN-A.1"),
            (9003, "X4", "TWIN_A.1"),
        ]
        + [
            (9004, "X5", "TWIN-A"),
            (9005, "X6", "TWIN-A.03"),
            (9006, "X7", "QIZ"),
            (9007, "X8", ""),
        ],
        "droplets": [
            (-1, -7, "empty", 40),
            (-2, -7, "", None),
            (-3, -8, "one gene", -1),
        ],
        "droplet_counts": [
            (-8, -3, -5, 4, None),
            (-8, -3, -5, 4, None),
            (-9, -3, -5, 1, NOON),
            (-7, -1, 9001, None, NOON),
        ]
        + [
            (-7, -1, 9001, -2, NOON),
            (-7, -99, 9001, 3, NOON),
            (-7, -2, 123456, 3, NOON),
        ],
        "cell_notes": [
            (-1, -1, "review", "", None),
            (-3, -2, "review", "old", NOON),
            (-2, -2, "review", None, NOON),
        ]
        + [(-4, -99, "review", "stranger", NOON)] * 2,
        "matrix_lines": [
            (folder, file_name, 10 * line_idx, line)
            for folder, files in EDGE_CASE_FOLDERS.items()
            for file_name, text in files.items()
            for line_idx, line in enumerate(text.split("\n"))
        ],
        "slice_lines": [
            (-1 - folder_idx, file_name, 10 * line_idx, line)
            for folder_idx, files in enumerate(EDGE_CASE_FOLDERS.values())
            for file_name, text in (files | EDGE_CASE_SLICE_FILES).items()
            for line_idx, line in enumerate(text.split("\n"))
        ],
        "slices": [
            (-3, "quoted", "other", '{"spot": "91", "hires": 1e-1, "lowres": 2}', None),
            (8, "list", "spot", '[{"lowres": 0.5}]', None),
            (9, "trailing", "spot", '{"spot": 1, "lowres": 0.5} }', None),
            (
                10,
                "twice",
                "spot",
                '{"note": 1, "note": 2, "lowres": 12345678901234567890123}',
                None,
            ),
            (11, "single quotes", "spot", "{'lowres': 0.5}", None),
            (
                12,
                "nested",
                "bead",
                '{"spot": {"lowres": 1}, "hires": null, "lowres": true}',
                None,
            ),
        ],
        "spots": [*spots, (10, "no counts", 5000.0, 5000.0, 1)],
        "spot_counts": [
            *copy_counts("spot_counts", spots),
            (9, "alone", None, 4),
            (77, "alone", "Qelm", 2),
        ],
        "beads": [*beads, (13, "unplaced", NAN, None)],
        "bead_counts": [
            *copy_counts("bead_counts", beads),
            (13, "unplaced", "", 120),
            (12, "unlisted", "Qelm", 3),
        ],
        "atlas_cells": [
            (-1, None, "Short", "No counts", 50, latent[:29]),
            (-2, "", None, None, None, [NAN, *latent[1:]]),
            (-3, "d", None, None, 0, [None, *latent[1:]]),
            *[
                (-10 - i, "d", None if i % 2 else "Copy", None, 5, latent)
                for i in range(24)
            ],
        ],
        "atlas_counts": [
            (-2, "Qelm", 3),
            (-2, "Qelm", 3),
            (-3, None, 1),
            (-999, "Qelm", 1),
        ],
    }
