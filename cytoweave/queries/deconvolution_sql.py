"""DuckDB reference implementations of the `cytoweave.queries.deconvolution` queries that can be expressed in SQL."""

from cytoweave.queries.common_sql import ATLAS_COUNTS, BEAD_COUNTS, HAS_COORDINATES

_PROFILES = f"""{ATLAS_COUNTS},
typed AS (
    SELECT *, count(*) OVER (PARTITION BY celltype) AS n_cells FROM atlas_cells
    WHERE celltype IS NOT NULL AND library_size > 0
),
profiles AS (
    SELECT celltype, feature, n_cells, count(*) AS n_detected, sum(umis / library_size) / n_cells AS profile
    FROM typed JOIN atlas USING (cell_id) GROUP BY celltype, feature, n_cells
)"""

TYPE_PROFILES = f"WITH {_PROFILES} SELECT * FROM profiles"

DECONVOLUTION_BEADS = f"WITH {BEAD_COUNTS} SELECT * FROM totals WHERE {HAS_COORDINATES} AND n_count >= 100"

SPECIFIC_FEATURES = f"""
WITH {_PROFILES}, {BEAD_COUNTS},
compared AS (
    SELECT own.celltype, own.feature, own.profile, ln(own.profile + 1e-9) - ln(
               coalesce(sum(other.profile), 0) / nullif((SELECT count(DISTINCT celltype) - 1 FROM typed), 0) + 1e-9
           ) AS log_fc
    FROM profiles own LEFT JOIN profiles other ON own.feature = other.feature AND own.celltype <> other.celltype
    GROUP BY 1, 2, 3
)
SELECT *, profile > 0.0002 AND log_fc > 0.75 AS for_beads
FROM compared SEMI JOIN counts USING (feature) WHERE profile > 0.000125 AND log_fc > 0.5"""
