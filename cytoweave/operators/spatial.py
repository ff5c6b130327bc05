"""Spatial operators: bounding boxes, grid binning, anatomical cropping and Hilbert curve ordering for blocking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import Dataset
from cytoweave.functions.geometry import (
    Point,
    is_above_line,
    finite_coordinate,
    grid_bin,
    hilbert_index,
    has_finite_coordinates,
)
from cytoweave.operators.subset import filter_cells
from cytoweave.runtime import Lookup, materialize

BOUNDS_COLUMNS = ("x_min", "x_max", "y_min", "y_max")
BIN_KEY = ("slice_id", "bin_x", "bin_y")
GRID_BINS_PER_AXIS = 100
CURVE_BITS = 24


@dataclass(frozen=True)
class TissueCrop:
    """An anatomical region defined by groups, coordinate bounds and a boundary line. The defaults select the cortex."""

    column: str = "region_no"
    groups: tuple[int, ...] = (1, 2, 3, 4, 6, 7)
    min_y: float = 2719
    max_x: float = 7835
    line: tuple[Point, Point] = ((7715, 5747), (4960, 9395))

    def contains(self) -> Column:
        """Return a non-null membership predicate. Bounds are inclusive, and checks on missing coordinates are skipped."""
        is_outside = (
            (finite_coordinate("y") < self.min_y)
            | (finite_coordinate("x") > self.max_x)
            | is_above_line(*self.line)
        )
        return F.coalesce(
            F.col(self.column).isin(*self.groups), F.lit(False)
        ) & ~F.coalesce(is_outside, F.lit(False))


def crop(dataset: Dataset, region: TissueCrop = TissueCrop()) -> Dataset:
    """Filter every table to the spots inside `region`."""
    return filter_cells(dataset, region.contains())


def get_tissue_coordinates(dataset: Dataset) -> DataFrame:
    """Select only the key, slice, barcode and coordinates of each cell."""
    return dataset.cells.select(
        *dict.fromkeys([*dataset.cell_key, "slice_id", "barcode", "x", "y"])
    )


def compute_slice_bounds(cells: DataFrame, by: str = "slice_id") -> Lookup:
    """Compute each slice's bounding box (`BOUNDS_COLUMNS`) from its cells with finite coordinates."""
    aggs = (F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    aliased_aggs = (agg.alias(name) for agg, name in zip(aggs, BOUNDS_COLUMNS))
    return Lookup(
        cells.filter(has_finite_coordinates()).groupBy(by).agg(*aliased_aggs), [by]
    )


def with_grid_bins(
    cells: DataFrame, bins_per_axis: int = GRID_BINS_PER_AXIS, by: str = "slice_id"
) -> DataFrame:
    """Add the grid indices ``bin_x`` and ``bin_y`` within each slice. Both are null without finite coordinates."""
    bins = {
        f"bin_{axis}": F.when(
            has_finite_coordinates(),
            grid_bin(
                F.col(axis), F.col(f"{axis}_min"), F.col(f"{axis}_max"), bins_per_axis
            ),
        )
        for axis in ("x", "y")
    }
    return (
        compute_slice_bounds(cells, by)
        .attach(cells, "left")
        .withColumns(bins)
        .drop(*BOUNDS_COLUMNS)
    )


def with_curve_order(cells: DataFrame, by: str = "slice_id") -> DataFrame:
    """Add ``curve``, a Hilbert sort key that preserves locality within a slice. Null without finite coordinates."""
    curve = F.when(
        has_finite_coordinates(),
        hilbert_index(F.col("bin_x"), F.col("bin_y"), CURVE_BITS),
    )
    return (
        with_grid_bins(cells, 1 << CURVE_BITS, by)
        .withColumn("curve", curve)
        .drop("bin_x", "bin_y")
    )


def compute_grid_averages(
    dataset: Dataset, bins_per_axis: int = GRID_BINS_PER_AXIS
) -> DataFrame:
    """Compute ``n_beads``, the bead centroid and ``mean_count`` for each non-empty bin and feature detected in it."""
    binned = materialize(
        with_grid_bins(dataset.cells.filter(has_finite_coordinates()), bins_per_axis)
    )
    bin_stats = binned.groupBy(*BIN_KEY).agg(
        F.count("*").alias("n_beads"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )
    binned_counts = dataset.counts.join(binned, list(dataset.cell_key))
    sums = binned_counts.groupBy(*BIN_KEY, dataset.feature_key).agg(
        F.sum("umis").alias("umis")
    )
    return (
        sums.join(bin_stats, list(BIN_KEY))
        .withColumn("mean_count", F.col("umis") / F.col("n_beads"))
        .drop("umis")
    )
