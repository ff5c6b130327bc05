"""Crop the cortex using computed clusters instead of hand-drawn regions, and map atlas subclasses onto it.

The job writes these stages under its output directory:

* ``clusters``: each spot's cluster, reused when different clusters or subclasses are selected;
* ``cortex``: the cropped and renormalized spots, with the scores of all subclasses as the ``predictions`` assay;
* ``maps``: the ``scores`` of the selected subclasses, and the cluster ``labels`` with the cortex and slice bounds.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cytoweave.dataset import Dataset
from cytoweave.functions.geometry import has_finite_coordinates
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.metadata import add_metadata
from cytoweave.operators.neighbors import PointIndex
from cytoweave.operators.spatial import (
    BOUNDS_COLUMNS,
    TissueCrop,
    crop,
    compute_slice_bounds,
)
from cytoweave.operators.summaries import TISSUE_LABELS, compute_label_positions
from cytoweave.plans.annotation import (
    build_class_score_map,
    normalize_atlas,
    transfer_labels,
    with_top_classes,
)
from cytoweave.plans.reduction import normalize_blocks, reduce_units, with_clusters
from cytoweave.plans.stages import Stages
from cytoweave.runtime import run_concurrently
from cytoweave.sources.slices import with_image_positions
from cytoweave.sources.store import Tables, resolve_output_dir, save_tables
from cytoweave.sources.tables import (
    ATLAS_TABLES,
    SPATIAL_KEY,
    SPOT_TABLES,
    read_atlas,
    read_spots,
    read_table,
    table_paths,
)

# The atlas subclasses that form the cortical layers, ordered from outermost to innermost.
CORTEX_SUBCLASSES = (
    "Veil",
    "B1/2 QT",
    "B3",
    "B4 ZP",
    "B4 QT",
    "B5b",
    "B5B",
    "Qv+ relay",
    "Sheath",
)


@dataclass(frozen=True)
class CortexMapSettings:
    """User-configurable job settings. ``cortex.groups`` lists the clusters to keep."""

    resolution: float = 0.8
    n_dims: int = 30
    approximate_neighbors: bool = False
    cortex: TissueCrop = TissueCrop(column="cluster")
    subclasses: tuple[str, ...] = CORTEX_SUBCLASSES


def run_cortex_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: CortexMapSettings = CortexMapSettings(),
) -> DataFrame:
    """Run or resume the job in `output` and return the selected subclasses' scores for spots with coordinates."""
    output, spots = resolve_output_dir(spark, output), read_spots(spark, data_dir)

    def cluster_spots() -> Tables:
        reduction = reduce_units(
            normalize_blocks(pack_cells(spots, "slice_id")), settings.n_dims
        )
        slices = reduction.layer.blocks.as_dataset()
        index = PointIndex(reduction.points)
        slices = with_clusters(
            slices, index, settings.resolution, settings.approximate_neighbors
        )
        return {"spots": slices.cells.select(*SPATIAL_KEY, "cluster")}

    def crop_cortex() -> Dataset:
        cluster_params = (
            settings.resolution,
            settings.n_dims,
            settings.approximate_neighbors,
        )
        clusters = Stages(
            spark, output, table_paths(data_dir, *SPOT_TABLES), cluster_params
        ).tables("clusters", cluster_spots)
        return crop(add_metadata(spots, clusters["spots"]), settings.cortex)

    def annotate_cortex() -> Dataset:
        atlas, cortex = run_concurrently(
            spark,
            lambda: normalize_atlas(read_atlas(spark, data_dir)),
            lambda: normalize_blocks(pack_cells(crop_cortex(), "slice_id")),
        )
        scored = transfer_labels(
            atlas, cortex, "subclass", settings.n_dims, settings.approximate_neighbors
        )
        return with_top_classes(scored)

    input_paths = table_paths(data_dir, *SPOT_TABLES, *ATLAS_TABLES)
    annotated = Stages(
        spark, output, input_paths, replace(settings, subclasses=())
    ).dataset("cortex", annotate_cortex)
    scores = with_image_positions(
        build_class_score_map(annotated, settings.subclasses),
        read_table(spark, data_dir, "slices"),
    )
    scores = scores.withColumnsRenamed(
        {"label": "subclass", "top_label": "top_subclass"}
    ).select(
        *SPATIAL_KEY,
        "subclass",
        "cluster",
        "image_x",
        "image_y",
        "score",
        "top_subclass",
        "top_score",
    )
    return save_tables(
        f"{output}/maps",
        scores=scores,
        labels=_compute_cluster_label_positions(annotated.cells, spots.cells),
    )["scores"]


def _compute_cluster_label_positions(cortex: DataFrame, spots: DataFrame) -> DataFrame:
    labels = compute_label_positions(
        cortex.filter(has_finite_coordinates()),
        ["slice_id", "cluster"],
        ["barcode"],
        TISSUE_LABELS,
    )
    labels_with_bounds = (
        compute_slice_bounds(spots)
        .attach(labels)
        .withColumnsRenamed({name: f"slice_{name}" for name in BOUNDS_COLUMNS})
    )
    return (
        compute_slice_bounds(cortex)
        .attach(labels_with_bounds)
        .withColumnRenamed("n_cells", "n_spots")
    )
