"""Load raw slice folders, then normalize, cluster and lay out each slice independently.

The job writes two stages under its output directory:

* ``loaded``: the tables from `load_slice_folders`, including the per-folder ``report`` and the ``quarantine``;
* ``clustered``: the spots with their counts, positions, components, graph, clusters and layout, and the models
  ``features``, ``loadings``, ``spread``, ``genes`` and ``scale_factors``. Each folder is one ``unit``. Features are
  keyed by position in that folder's gene list, so duplicate gene symbols remain distinct.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cytoweave.dataset import COUNTS, Assay, Dataset
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.ordering import with_row_number
from cytoweave.plans.reduction import (
    get_cells_with_layout,
    build_clustered_dataset,
    normalize_blocks,
    reduce_units,
)
from cytoweave.plans.stages import Stages
from cytoweave.runtime import Lookup
from cytoweave.sources.slice_folders import FOLDER_PARTITION_COL, load_slice_folders
from cytoweave.sources.store import Tables, resolve_output_dir


@dataclass(frozen=True)
class FolderSettings:
    """User-configurable job settings. Changing them does not invalidate the ``loaded`` stage."""

    n_sample: int = 5000
    n_dims: int = 30
    resolution: float = 0.8
    approximate_neighbors: bool = False


def run_folder_clustering(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    settings: FolderSettings = FolderSettings(),
) -> DataFrame:
    """Run or resume the job in `output` for the folders under `root`, and return every spot that has counts.

    A folder's clusters and layout depend only on its own counts, not on tissue positions or on other folders.
    """
    output = resolve_output_dir(spark, output)
    loaded = Stages(spark, output, [root], None).tables(
        "loaded", lambda: load_slice_folders(spark, root)
    )
    clustered = Stages(spark, output, [root], settings).dataset(
        "clustered", lambda: cluster_folders(loaded, settings)
    )
    spots = get_cells_with_layout(clustered)
    return spots.select(
        "folder",
        "cell_pos",
        "barcode",
        "n_count",
        "x",
        "y",
        "cluster",
        "layout_1",
        "layout_2",
    )


def cluster_folders(
    tables: Tables, settings: FolderSettings = FolderSettings()
) -> Dataset:
    """Cluster and lay out each loaded folder. Clusters of equal size are ordered by their smallest barcode."""
    unit_lookup = Lookup(
        with_row_number(tables["scale_factors"].select("folder"), ["folder"], "unit"),
        ["folder"],
    )
    spots, counts, genes, scale_factors = (
        unit_lookup.attach(tables[name]).drop(FOLDER_PARTITION_COL)
        for name in ("barcodes", "counts", "genes", "scale_factors")
    )
    slices = Dataset(spots, ("unit", "cell_pos")).with_assay(
        "spatial", Assay("gene_pos", {COUNTS: counts})
    )
    residuals = normalize_blocks(
        pack_cells(slices, "unit", order_by=["barcode"]), settings.n_sample
    )
    reduction = reduce_units(residuals, settings.n_dims)
    clustered = build_clustered_dataset(
        reduction, settings.resolution, settings.n_dims, settings.approximate_neighbors
    )
    return clustered.with_models(genes=genes, scale_factors=scale_factors)
