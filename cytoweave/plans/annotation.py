"""Annotate cells, spots and beads by label transfer from an atlas, starting from raw atlas and query counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import Dataset
from cytoweave.functions.geometry import has_finite_coordinates
from cytoweave.functions.vectors import l2_normalize
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.counts import filter_to_listed_cells
from cytoweave.operators.dense_layer import DenseLayer
from cytoweave.operators.depth_model import select_most_variable
from cytoweave.operators.metadata import (
    add_metadata,
    attach_assay,
    get_levels,
    set_identity,
)
from cytoweave.operators.neighbors import PointIndex
from cytoweave.operators.pca import embed_all_cells, fit_components
from cytoweave.operators.subset import subset_cells
from cytoweave.operators.transfer import (
    TransferSearchConfig,
    select_top_classes,
    compute_class_scores,
    find_anchors,
    fill_missing_classes,
)
from cytoweave.plans.reduction import (
    COMPONENT_TOLERANCE,
    N_RESIDUAL_FEATURES,
    normalize_blocks,
    reduce_units,
    with_layout,
)
from cytoweave.runtime import Lookup, run_concurrently, materialize

ATLAS_SAMPLE_SIZE = 3000
PREDICTIONS_ASSAY = "predictions"


@dataclass(frozen=True)
class SharedSpace:
    """L2-normalized atlas and query embeddings in the atlas's PCA space, and the loadings used to project them."""

    atlas: DataFrame
    query: DataFrame
    loadings: DataFrame


def normalize_atlas(atlas: Dataset) -> DenseLayer:
    """Return the residuals of the whole atlas, using a depth model fitted on a sample."""
    return normalize_blocks(pack_cells(atlas), ATLAS_SAMPLE_SIZE)


def prepare_atlas(
    residuals: DenseLayer, n_dims: int = 30, approximate: bool = False
) -> Dataset:
    """Build the atlas dataset with its depth model, feature ranks, principal components and layout."""
    reduction = reduce_units(residuals, n_dims)
    return with_layout(
        reduction.attach_to(residuals.blocks.as_dataset()),
        PointIndex(reduction.points),
        approximate,
    )


def fit_shared_space(
    atlas: DenseLayer,
    query: DenseLayer,
    atlas_unit: Column | None = None,
    n_dims: int = 30,
    tolerance: float = COMPONENT_TOLERANCE,
) -> SharedSpace:
    """Fit PCA on the atlas's variable features that are also in the query model, and project both datasets.

    `atlas_unit` maps a query ``unit`` to its atlas unit and defaults to unit 0.
    """
    query_features = query.model.select("unit", "feature")
    if atlas_unit is None:
        feature_keys = query_features.select("feature").distinct()
    else:
        feature_keys = query_features.withColumn("unit", atlas_unit).distinct()
    variable_layer = select_most_variable(atlas, N_RESIDUAL_FEATURES)
    variable_layer = replace(
        variable_layer,
        model=variable_layer.model.join(
            feature_keys, feature_keys.columns, "left_semi"
        ),
    )
    loadings = fit_components(variable_layer, n_dims, tolerance).loadings

    query_loadings = loadings.drop("unit")
    if atlas_unit is not None:
        atlas_loadings = loadings.withColumnRenamed("unit", "home")
        query_loadings = (
            query_features.withColumn("home", atlas_unit)
            .join(atlas_loadings, ["home", "feature"])
            .drop("home")
        )
    embeddings = run_concurrently(
        loadings.sparkSession,
        lambda: embed_all_cells(atlas, loadings, n_dims),
        lambda: embed_all_cells(query, query_loadings, n_dims),
    )
    return SharedSpace(
        *(df.withColumn("vec", l2_normalize(F.col("vec"))) for df in embeddings),
        loadings,
    )


def get_labels(cells: DataFrame, column: str) -> DataFrame:
    """Return ``cell_id`` and ``label`` for the cells with a non-null label."""
    return cells.select("cell_id", F.col(column).alias("label")).dropna()


def find_transfer_anchors(
    atlas: DenseLayer,
    query: DenseLayer,
    labels: DataFrame,
    atlas_unit: Column | None = None,
    search: TransferSearchConfig = TransferSearchConfig(),
) -> DataFrame:
    """Find anchors between each query unit and the labeled atlas cells, given the residuals of both."""
    shared_space = fit_shared_space(atlas, query, atlas_unit)
    labeled_points = materialize(filter_to_listed_cells(shared_space.atlas, labels))
    return find_anchors(labeled_points, shared_space.query, atlas_unit, search=search)


def compute_transfer_scores(
    anchors: DataFrame,
    points: DataFrame,
    labels: DataFrame,
    search: TransferSearchConfig = TransferSearchConfig(),
) -> DataFrame:
    """Materialize a score per query cell and class, using the nearest anchors in the query's own embedding `points`."""
    return materialize(
        fill_missing_classes(
            compute_class_scores(anchors, points, labels, search), points, labels
        )
    )


def with_predictions(
    dataset: Dataset, scores: DataFrame, anchors: DataFrame
) -> Dataset:
    """Add the class scores as the ``predictions`` assay, with one feature per class, and the ``anchors`` model."""
    values = scores.select(
        "cell_id", F.col("label").alias("feature"), F.col("score").alias("value")
    )
    return attach_assay(dataset, PREDICTIONS_ASSAY, values).with_models(anchors=anchors)


def get_prediction_scores(dataset: Dataset) -> DataFrame:
    """Return the ``predictions`` assay as ``cell_id``, ``label`` and ``score``."""
    return dataset.layer("data", PREDICTIONS_ASSAY).withColumnsRenamed(
        {"feature": "label", "value": "score"}
    )


def with_top_classes(annotated: Dataset) -> Dataset:
    """Add each cell's top class in the ``predictions`` assay to the metadata, with ``predicted_id`` as the identity."""
    return set_identity(
        add_metadata(
            annotated, materialize(select_top_classes(get_prediction_scores(annotated)))
        ),
        "predicted_id",
    )


def build_class_score_map(annotated: Dataset, labels: Sequence[str]) -> DataFrame:
    """Join the metadata of cells with finite coordinates to their ``score`` for each of `labels` in the atlas."""
    scores = get_prediction_scores(annotated).filter(F.col("label").isin(*labels))
    return annotated.cells.filter(has_finite_coordinates()).join(scores, "cell_id")


def transfer_labels(
    atlas: DenseLayer,
    query: DenseLayer,
    column: str,
    n_dims: int,
    approximate: bool = False,
) -> Dataset:
    """Return the query dataset with its own `n_dims` principal components and predictions for an atlas label column.

    See `with_predictions` for the assay and model that are added.
    """
    labels = get_labels(atlas.blocks.cells, column)
    search = TransferSearchConfig.of(approximate)
    anchors, query_reduction = run_concurrently(
        labels.sparkSession,
        lambda: find_transfer_anchors(atlas, query, labels, search=search),
        lambda: reduce_units(query, n_dims),
    )
    dataset = query_reduction.attach_to(query.blocks.as_dataset())
    return with_predictions(
        dataset,
        compute_transfer_scores(anchors, query_reduction.points, labels, search),
        anchors,
    )


def assign_folds(
    atlas: Dataset, column: str = "celltype", split_by: str = "donor"
) -> DataFrame:
    """Assign a ``fold`` to each labeled cell that has counts, alternating 0 and 1 across the values of `split_by`."""
    labeled_cells = atlas.cells.select("cell_id", split_by, column).dropna()
    labeled_cells = materialize(
        filter_to_listed_cells(
            labeled_cells, atlas.count_rows.select("cell_id").distinct()
        )
    )
    folds = get_levels(labeled_cells, split_by).select(
        split_by, (F.col("level_idx") % 2).alias("fold")
    )
    return Lookup(folds, [split_by]).attach(labeled_cells)


def predict_held_out(
    atlas: Dataset, column: str = "celltype", split_by: str = "donor"
) -> DataFrame:
    """Predict the labels of each of the two folds from the other fold, using only counts; see `assign_folds`."""
    cells = assign_folds(atlas, column, split_by)
    residuals = normalize_blocks(
        pack_cells(subset_cells(atlas, cells), "fold"), ATLAS_SAMPLE_SIZE
    )
    labels = get_labels(cells, column)
    anchors, fold_reduction = run_concurrently(
        labels.sparkSession,
        lambda: find_transfer_anchors(
            residuals, residuals, labels, atlas_unit=1 - F.col("unit")
        ),
        lambda: reduce_units(residuals),
    )
    scores = compute_class_scores(anchors, fold_reduction.points, labels)
    predictions = select_top_classes(scores).withColumnRenamed("top_label", "predicted")
    return cells.join(predictions, "cell_id", "left").select(
        "cell_id", "fold", column, "predicted", "top_score"
    )
