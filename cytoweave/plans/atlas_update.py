"""Incrementally insert, update and delete labeled cells in a stored atlas, without rebuilding it.

An update batch has the same tables as an atlas, and its cells are upserted by id. A cell listed without counts is
deleted, and one with a null label is removed from that label column's index. New cells are normalized with the stored
depth model and projected onto the stored principal components, so existing embeddings don't change and previously
labeled slices stay comparable. Rebuild the atlas once it gains a cell type that those components can't represent.

Each update writes a new atlas snapshot. Readers see the previous snapshot until the new one is complete, and updates
are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import COUNTS, Dataset
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.depth_model import centred_residuals
from cytoweave.operators.index_updates import POINT_KEY, update_index
from cytoweave.operators.transfer import K_SCORE, ReferenceAtlas
from cytoweave.plans.atlas_store import (
    ATLAS_STAGE,
    StoredAtlas,
    labelled_directions,
    with_reference,
)
from cytoweave.runtime import attach, materialize
from cytoweave.scratch import scratch_space
from cytoweave.sources.datasets import dataset_from_snapshot, save_dataset
from cytoweave.sources.store import SnapshotStore
from cytoweave.sources.tables import read_atlas


def run_atlas_update(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Upsert the atlas cells in `data_dir` into the atlas stored in `output`; see `compute_label_support`."""
    return apply_atlas_update(read_atlas(spark, data_dir), output)


def apply_atlas_update(updates: Dataset, output: str) -> DataFrame:
    """Upsert `updates` into the atlas in `output`, save a new snapshot and return the upserted cells' label support."""
    spark = updates.cells.sparkSession
    store = SnapshotStore(spark, f"{output}/{ATLAS_STAGE}")
    snapshot = store.latest().validated()
    with scratch_space(spark):
        # Keep the properties, which identify the original input, so that storing it again doesn't undo the updates.
        updated_atlas = save_dataset(
            upsert_atlas_cells(StoredAtlas(dataset_from_snapshot(snapshot)), updates),
            store.path,
            snapshot.properties,
        )
    return compute_label_support(StoredAtlas(updated_atlas), updates.cells)


def upsert_atlas_cells(stored_atlas: StoredAtlas, updates: Dataset) -> Dataset:
    """Return the atlas with the cells of `updates` upserted by ``cell_id`` into all of its tables and indexes."""
    atlas = stored_atlas.dataset
    blocks = pack_cells(updates)
    label_columns = stored_atlas.label_columns
    incoming = blocks.as_dataset()
    update_ids = updates.cells.select("cell_id")
    points = stored_atlas.project(
        DenseLayer.of(blocks, atlas.models["features"], centred_residuals)
    )

    added_points = materialize(
        labelled_directions(incoming.cells, points, label_columns)
    )
    removed_keys = update_ids.withColumn(
        "unit", F.explode(F.lit(list(range(len(label_columns)))).cast("array<bigint>"))
    )
    index, neighbor_lists, _ = update_index(
        *stored_atlas.reference(),
        K_SCORE,
        added_points,
        removed_keys,
        stored_atlas.search.index,
    )

    def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
        return attach(target, update_ids, ["cell_id"], "left_anti").unionByName(source)

    return (
        with_reference(atlas, ReferenceAtlas(index, neighbor_lists))
        .with_cells(upsert(atlas.cells, incoming.cells))
        .with_layer(COUNTS, upsert(atlas.counts, incoming.counts))
        .with_features(atlas.features.union(incoming.features).distinct())
        .with_cell_tables(pca=upsert(atlas.cell_tables["pca"], points))
    )


def compute_label_support(atlas: StoredAtlas, cells: DataFrame) -> DataFrame:
    """Measure how well the labels of `cells` agree with the rest of the atlas, to detect a mislabeled update batch.

    Returns one row per ``label_column`` and ``cell_id`` with a non-null ``label``. ``n_others`` counts the cell's
    stored neighbors that are not in `cells`, and ``support`` is the fraction of those with the same label, or null if
    there are none.
    """
    label_columns = atlas.label_columns
    cell_ids = cells.select("cell_id")
    exploded_labels = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in label_columns))
    ).alias("unit", "label")
    labels = atlas.dataset.cells.select("cell_id", exploded_labels).dropna()
    target_labels = labels.join(cell_ids, "cell_id", "left_semi")
    other_labels = labels.join(cell_ids, "cell_id", "left_anti")
    neighbors = target_labels.join(atlas.dataset.models["neighborhoods"], POINT_KEY)
    neighbors = neighbors.select(
        *POINT_KEY, "label", F.explode("neighbors").alias("neighbor_id")
    )
    label_pairs = attach(
        neighbors,
        other_labels.toDF("neighbor_id", "unit", "other"),
        ["unit", "neighbor_id"],
        "left",
    )
    return label_pairs.groupBy(
        F.lit(label_columns)[F.col("unit")].alias("label_column"), "cell_id", "label"
    ).agg(
        F.count("other").alias("n_others"),
        F.avg((F.col("other") == F.col("label")).cast("int")).alias("support"),
    )
