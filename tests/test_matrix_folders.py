"""Tests for ingesting matrix folders from files on disk."""

import gzip
from pathlib import Path

import pytest
from cytoweave.sources.slice_folders import (
    ingest_slices,
    summarize_spots,
    read_stored_slice,
)
from tests.compare import run_sql_to_pandas


@pytest.fixture
def delivery(awkward_dir, tmp_path) -> Path:
    """Write the ``matrix_lines`` table out as files, gzipping the barcode lists, and return the root directory."""
    root = tmp_path / "delivery 1+2"
    lines = run_sql_to_pandas("FROM matrix_lines ORDER BY line_no", awkward_dir)
    for (folder, file_name), rows in lines.groupby(["folder", "file_name"]):
        (root / folder).mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in rows["line_text"]).encode()
        if file_name == "barcodes.tsv":
            file_name = f"{file_name}.gz"
            content = gzip.compress(content)
        (root / folder / file_name).write_bytes(content)
    return root


def test_slices_are_validated_and_stored_and_overwritten_independently(spark, tmp_path):
    def write_slice_folder(root: str, folder: str, **overrides: str):
        # The positions and scale factors are intentionally malformed.
        files = {
            "genes.tsv": "A1\tQelm\nA2\tZuvr\n",
            "barcodes.tsv": "A\nB\nC\nD\n",
            "matrix.mtx": "2 4 3\n1 1 5\n2 1 7\n9 2 1\n",
            "positions.csv": " A,-1.50,2,x,y\r\nA,9,9\nB,1e3, 4\nC,3.\nd,1,1\n",
            "scale_factors.json": '{"spot": 90,\n "hires": "0.2", "more": {"lowres": 1}}',
        }
        (tmp_path / root / folder).mkdir(parents=True)
        for file_name, text in files.items():
            (tmp_path / root / folder / file_name).write_text(
                overrides.get(file_name.partition(".")[0], text)
            )

    store_path = str(tmp_path / "store")
    write_slice_folder("first", "front")
    write_slice_folder("first", "rear")
    write_slice_folder("first", "cut off", matrix="2 4 3\n")
    write_slice_folder(
        "second",
        "rear",
        matrix="2 4 1\n1 2 3\n",
        scale_factors='{"spot": 90, "hires": NaN}',
    )
    for root in ("first", "second"):
        tables = ingest_slices(spark, str(tmp_path / root), store_path)

    spots = {row[:2]: row[2:] for row in summarize_spots(tables).collect()}
    assert len(spots) == 8
    assert spots["front", 1] == ("A", 12, 2, -1.5, 2.0, 90.0, None, None)
    assert spots["rear", 2] == ("B", 3, 1, None, None, None, None, None)
    reason_counts = dict(
        tables["quarantine"]
        .filter("folder != 'rear'")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert reason_counts == {
        "size_mismatch": 1,
        "position_out_of_range": 1,
        "unusable_position": 2,
        "missing_position": 1,
    }
    assert [
        row.umis
        for row in read_stored_slice(spark, store_path, "rear")["counts"].collect()
    ] == [3]
