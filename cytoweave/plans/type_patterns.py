"""Find spatially variable genes within each cell type, after splitting the bead counts by type.

On unsplit beads, the top spatially variable genes mostly just reflect where each cell type is located. The job writes
three stages under its output directory:

* ``decomposition``: the one or two cell types of every bead with coordinates and sufficient sequencing depth;
* ``parts``: a dataset of fractional counts with one cell per bead and type, at the bead's position;
* ``patterns``: Moran's I of the most variable genes per slice and type, computed on the grid of the whole slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.dataset import COUNTS, Assay, Dataset
from cytoweave.operators.autocorrelation import binned_morans_i
from cytoweave.operators.blocks import pack_cells
from cytoweave.operators.deconvolution import PROFILE_FLOOR, type_profiles
from cytoweave.operators.depth_model import (
    compute_analytic_residuals,
    select_most_variable,
)
from cytoweave.operators.ordering import with_row_number
from cytoweave.operators.spatial import with_grid_bins
from cytoweave.plans.bead_analysis import decompose
from cytoweave.plans.stages import Stages
from cytoweave.runtime import Lookup, materialize
from cytoweave.sources.store import resolve_output_dir
from cytoweave.sources.tables import (
    ATLAS_TABLES,
    BEAD_TABLES,
    SPATIAL_KEY,
    read_atlas,
    read_beads,
    table_paths,
)

PART_KEY = (*SPATIAL_KEY, "celltype")

_GROUP_KEY = ["slice_id", "celltype"]


@dataclass(frozen=True)
class PatternSettings:
    """User-configurable job settings. Changing them does not invalidate the ``parts`` stage."""

    grid_cuts: int = 100
    n_candidates: int = 1000


def run_type_patterns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: PatternSettings = PatternSettings(),
) -> DataFrame:
    """Run or resume the job in `output` and return the result of `compute_patterns_within_types`."""
    beads = read_beads(spark, data_dir)
    atlas = read_atlas(spark, data_dir)
    output = resolve_output_dir(spark, output)
    input_paths = table_paths(data_dir, *BEAD_TABLES, *ATLAS_TABLES)
    split_stages = Stages(spark, output, input_paths, None)
    classified_beads = split_stages.tables(
        "decomposition", lambda: decompose(beads, atlas)
    )["beads"]
    parts = split_stages.dataset(
        "parts",
        lambda: split_by_cell_type(beads, classified_beads, type_profiles(atlas)),
    )
    pattern_stages = Stages(spark, output, input_paths, settings)
    return pattern_stages.tables(
        "patterns",
        lambda: {"genes": compute_patterns_within_types(parts, beads.cells, settings)},
    )["genes"]


def split_by_cell_type(
    beads: Dataset, classified_beads: DataFrame, profiles: DataFrame
) -> Dataset:
    """Split each bead into one cell per ``celltype``, with its ``share`` of the bead and its fractional counts.

    A singlet's counts are all assigned to its first type. A ``doublet_certain`` bead's counts are split in proportion
    to each type's ``share * (profile + PROFILE_FLOOR)``, where the profile is 0 for features missing from the atlas.
    All other beads are dropped.
    """
    join_keys = list(SPATIAL_KEY)
    is_doublet = F.col("spot_class") == "doublet_certain"
    confident_beads = classified_beads.filter(
        is_doublet | (F.col("spot_class") == "singlet")
    )
    first_share = F.when(is_doublet, F.col("first_share")).otherwise(1.0)
    shares = {"first": first_share, "second": 1 - first_share}

    def explode_by_type(value_col: str, values: dict[str, Column]) -> Column:
        structs = (
            F.struct(F.col(f"{prefix}_type").alias("celltype"), value.alias(value_col))
            for prefix, value in values.items()
        )
        return F.inline(F.array(*structs))

    bead_counts = beads.counts.join(confident_beads, join_keys)
    atlas_profiles = materialize(profiles.select("celltype", "feature", "profile"))
    for prefix in shares:
        prefixed_profiles = atlas_profiles.toDF(
            f"{prefix}_type", "feature", f"{prefix}_profile"
        )
        bead_counts = (
            Lookup(prefixed_profiles, [f"{prefix}_type", "feature"])
            .attach(bead_counts, "left")
            .fillna(0.0, f"{prefix}_profile")
        )
    weights = {
        prefix: share * (F.col(f"{prefix}_profile") + PROFILE_FLOOR)
        for prefix, share in shares.items()
    }
    split_umis = {
        prefix: F.col("umis") * (weight / sum(weights.values()))
        for prefix, weight in weights.items()
    }
    counts = bead_counts.select(
        *join_keys, "feature", explode_by_type("umis", split_umis)
    ).filter("umis > 0")
    cells = (
        confident_beads.select(
            *join_keys, "spot_class", explode_by_type("share", shares)
        )
        .filter("share > 0")
        .join(beads.cells, join_keys)
    )
    return Dataset(cells, PART_KEY).with_assay(
        beads.default_assay, Assay("feature", {COUNTS: counts})
    )


def compute_patterns_within_types(
    parts: Dataset, beads: DataFrame, settings: PatternSettings = PatternSettings()
) -> DataFrame:
    """Return ``n_beads``, ``type_umis``, ``n_bins`` and ``morans_i`` per slice, ``celltype`` and variable feature.

    Depths, residuals and variable features are computed per slice and type. The grid spans all of the slice's `beads`.
    """
    grid_cuts = settings.grid_cuts
    bins = with_grid_bins(beads, grid_cuts).select(
        *SPATIAL_KEY, (F.col("bin_x") * grid_cuts + F.col("bin_y")).alias("bin")
    )
    groups = with_row_number(
        parts.cells.select(*_GROUP_KEY).distinct(), _GROUP_KEY, "unit"
    )
    cells = Lookup(groups, _GROUP_KEY).attach(parts.cells).join(bins, list(SPATIAL_KEY))
    blocks = pack_cells(parts.with_cells(cells), "unit", ["bin"], ("x", "y", "bin"))
    variable_layer = select_most_variable(
        compute_analytic_residuals(blocks), settings.n_candidates
    )
    feature_stats = variable_layer.model.selectExpr(
        "unit", "feature", "n_cells AS n_beads", "mean_count * n_cells AS type_umis"
    )
    patterns = Lookup(groups, ["unit"]).attach(
        binned_morans_i(variable_layer, grid_cuts).join(
            feature_stats, ["unit", "feature"]
        )
    )
    return patterns.selectExpr(
        *_GROUP_KEY, "feature", "n_beads", "type_umis", "n_points AS n_bins", "morans_i"
    )
