"""Summary tables for common plots: per-cell feature values, violin statistics, label positions and heatmaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoweave.dataset import COUNTS, DATA, Dataset
from cytoweave.functions.columns import get_type_ddl
from cytoweave.functions.expression import log_level
from cytoweave.operators.normalize import fit_scaling_model, with_scaled_values
from cytoweave.operators.ordering import (
    compute_exact_quantiles,
    top_n_per_group,
    with_row_number,
)
from cytoweave.operators.subset import subset_cells, subset_features
from cytoweave.runtime import Lookup, collect_bounded, materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
LAYOUT_LABELS = {"layout_1": "label_1", "layout_2": "label_2"}
TISSUE_LABELS = {"x": "label_x", "y": "label_y"}


def get_feature_values(
    dataset: Dataset, features: Sequence[str] | Mapping
) -> DataFrame:
    """Return one row per cell and selected feature, including zeros.

    Each row has the cell metadata, ``name``, ``umis`` and the log-normalized ``value``. `features` is a list of feature
    keys or a mapping from display name to key. A single aggregation by cell computes both the selected counts and
    the total.
    """
    keys_by_name = (
        features if isinstance(features, Mapping) else dict(zip(features, features))
    )
    feature_sums = [
        F.sum(F.when(F.col(dataset.feature_key) == key, F.col("umis")))
        for key in keys_by_name.values()
    ]
    cell_sums = dataset.count_rows.groupBy(*dataset.cell_key).agg(
        F.sum("umis").alias("_total"),
        F.array(*feature_sums).cast("array<bigint>").alias("_chosen"),
    )
    names = (
        F.lit(list(keys_by_name)) if keys_by_name else F.array().cast("array<string>")
    )
    df = dataset.cells.join(cell_sums, list(dataset.cell_key), "left")
    df = df.select("*", F.posexplode(names).alias("_at", "name"))
    umis = F.coalesce(F.get("_chosen", F.col("_at")), F.lit(0))
    return df.withColumns(
        {"umis": umis, "value": log_level(umis, F.col("_total"))}
    ).drop("_total", "_chosen", "_at")


def get_layer_values(
    dataset: Dataset,
    selected_features: DataFrame,
    by: Sequence[str] = (),
    layer: str = DATA,
) -> DataFrame:
    """Return one row per cell and selected feature of any stored layer (e.g. class scores), filling gaps with 0.

    `selected_features` is a small table of features and may have extra columns. With `by`, each group of cells, such
    as a slice, has its own feature list.
    """
    join_keys = [*dataset.cell_key, dataset.feature_key]
    feature_list = F.collect_list(
        F.struct(*(name for name in selected_features.columns if name not in by))
    ).alias("_chosen")
    feature_lookup = Lookup(selected_features.groupBy(*by).agg(feature_list), by)
    features = feature_lookup.table.select(F.inline("_chosen"))
    value_col = "umis" if layer == COUNTS else "value"
    sparse_values = (
        subset_features(dataset, features).layer(layer).select(*join_keys, value_col)
    )
    grid = (
        feature_lookup.attach(dataset.cells)
        .select("*", F.inline("_chosen"))
        .drop("_chosen")
    )
    return grid.join(sparse_values, join_keys, "left").fillna(0, [value_col])


def preview_matrix(
    dataset: Dataset, by: str, label: str, n_features: int = 3, n_cells: int = 10
) -> DataFrame:
    """Return dense counts for the first features and each group's first cells, with ``gene_pos`` and ``cell_pos``."""
    first_features = (
        dataset.features.orderBy(dataset.feature_key).limit(n_features).collect()
    )
    cells = top_n_per_group(dataset.cells, [by], dataset.cell_key, n_cells, "cell_pos")
    keys_by_position = {
        position: row[dataset.feature_key]
        for position, row in enumerate(first_features, start=1)
    }
    preview = get_feature_values(
        subset_cells(dataset, cells), keys_by_position
    ).withColumn("gene_pos", F.col("name").cast("int"))
    labels = F.lit([row[label] for row in first_features]).cast("array<string>")
    return preview.withColumn(label, F.element_at(labels, F.col("gene_pos"))).drop(
        "name", "value"
    )


def unpivot_metrics(
    cells: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot numeric metadata columns into ``metric`` and ``value``, with one row per cell and metric."""
    wide_df = cells.select(
        *id_cols, *(F.col(metric).cast("double") for metric in metrics)
    )
    return wide_df.unpivot(list(id_cols), list(metrics), "metric", "value")


def histogram(bin_index: Column, n_bins: int) -> Column:
    """Return an aggregate expression that counts rows in bins 0 to `n_bins` - 1, with overflow in the last bin."""
    capped_index = F.least(bin_index, F.lit(n_bins - 1))
    return F.array(*(F.count_if(capped_index == i) for i in range(n_bins)))


def summarize_distributions(
    values: DataFrame, by: Sequence[str], row_key: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_cells``, range, quartiles and mean of each group's non-null ``value``, plus any `extra_aggs`."""
    values = materialize(values)
    basic_stats = values.groupBy(*by).agg(
        F.count("value").alias("n_cells"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.avg("value").alias("mean"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    summary = basic_stats.join(
        compute_exact_quantiles(values, by, "value", row_key, QUARTILES),
        list(by),
        "left",
    )
    return summary.select(
        *by, "n_cells", "minimum", *QUARTILES, "maximum", "mean", *extra_aggs
    )


def compute_violin_stats(
    values: DataFrame, group_col: str, raw_names: Sequence[str]
) -> DataFrame:
    """Compute quartiles and a 20-bin log-scale histogram per group and ``symbol`` from `get_feature_values` output.

    ``layer`` is ``counts`` for the features in `raw_names` and ``data`` (normalized values) for all others.
    """
    is_raw = F.col("name").isin(*raw_names)
    plot_values = values.select(
        "cell_id",
        group_col,
        F.col("name").alias("symbol"),
        F.when(is_raw, "counts").otherwise("data").alias("layer"),
        F.when(is_raw, F.col("umis")).otherwise(F.col("value")).alias("value"),
        F.when(is_raw, F.log1p("umis")).otherwise(F.col("value")).alias("logged"),
    )
    bin_counts = histogram(F.floor(2 * F.col("logged")), 20)
    return summarize_distributions(
        plot_values, [group_col, "symbol", "layer"], ["cell_id"], histogram=bin_counts
    ).drop("minimum", "mean")


def compute_approx_percentiles(
    values: DataFrame, by: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 of ``value`` per group with a mergeable sketch, within `rank_error` of the true rank."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    estimates = values.groupBy(*by).agg(
        F.count("value").alias("n_cells"),
        F.percentile_approx("value", probabilities, round(1 / rank_error)).alias("all"),
    )
    exploded = estimates.select(
        *by, "n_cells", F.posexplode("all").alias("index", "estimate")
    )
    return exploded.select(
        *by, (F.col("index") + 1).alias("percentile"), "n_cells", "estimate"
    )


def compute_label_positions(
    points: DataFrame,
    by: Sequence[str],
    row_key: Sequence[str],
    axes: Mapping[str, str],
) -> DataFrame:
    """Compute each group's ``n_cells`` and label position (median per axis). `axes` maps input to output columns."""
    unpivoted = unpivot_metrics(points, [*by, *row_key], list(axes))
    medians = compute_exact_quantiles(
        unpivoted, [*by, "metric"], "value", row_key, {"median": 0.5}
    )
    positions = medians.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("metric") == axis, F.col("median"))).alias(name)
            for axis, name in axes.items()
        )
    )
    return (
        points.groupBy(*by).agg(F.count("*").alias("n_cells")).join(positions, list(by))
    )


def cap_at_quantile(
    values: DataFrame, by: Sequence[str], row_key: Sequence[str], quantile: float = 0.95
) -> DataFrame:
    """Add ``cutoff``, the `quantile` of the group's positive values (null if none), and ``capped``, the clipped value."""
    values = materialize(values)
    cutoffs = compute_exact_quantiles(
        values.filter(F.col("value") > 0), by, "value", row_key, {"cutoff": quantile}
    )
    return (
        Lookup(cutoffs, by)
        .attach(values, "left")
        .withColumn("capped", F.least("value", "cutoff"))
    )


def build_group_heatmap(
    dataset: Dataset, markers: DataFrame, group_col: str
) -> DataFrame:
    """Return the ``scaled`` expression of ranked markers in all cells, with ``cell_pos`` and ``gene_pos`` in group order.

    Genes are deduplicated: ``marker_of`` is the first group that lists the gene as a marker.
    """
    feature_key = dataset.feature_key
    unique_markers = (
        markers.groupBy(feature_key)
        .agg(F.min(F.struct(group_col, "rank")).alias("first"))
        .select("first.*", feature_key)
    )
    marker_rows = sorted(collect_bounded(unique_markers, "genes"))
    genes = [row[feature_key] for row in marker_rows]
    gene_array, group_array = (
        F.lit([row[name] for row in marker_rows]).cast(
            f"array<{get_type_ddl(markers, name)}>"
        )
        for name in (feature_key, group_col)
    )

    cells = dataset.cells.select(*dataset.cell_key, group_col, "n_count")
    cells = with_row_number(cells, [group_col, *dataset.cell_key], "cell_pos", start=1)
    sparse_values = dataset.counts.filter(F.col(feature_key).isin(genes)).join(
        cells, list(dataset.cell_key)
    )
    sparse_values = sparse_values.select(
        *dataset.cell_key,
        feature_key,
        log_level(F.col("umis"), F.col("n_count")).alias("value"),
    )

    # Collect each cell's values into a map before the join to avoid shuffling the dense grid.
    values_by_gene = F.map_from_entries(
        F.collect_list(F.struct(feature_key, "value"))
    ).alias("by_gene")
    cells_with_values = cells.join(
        sparse_values.groupBy(*dataset.cell_key).agg(values_by_gene),
        list(dataset.cell_key),
        "left",
    )
    grid = cells_with_values.select(
        "*", F.posexplode(gene_array).alias("gene_pos", feature_key)
    )
    grid = grid.withColumns(
        {
            "gene_pos": F.col("gene_pos") + 1,
            "value": F.col("by_gene")[F.col(feature_key)],
        }
    )
    scaled = with_scaled_values(
        grid, fit_scaling_model(sparse_values, feature_key, cells.count()), feature_key
    )
    marker_of = F.element_at(group_array, F.col("gene_pos")).alias("marker_of")
    return scaled.select(
        *dataset.cell_key,
        feature_key,
        group_col,
        marker_of,
        "cell_pos",
        "gene_pos",
        "scaled",
    )
