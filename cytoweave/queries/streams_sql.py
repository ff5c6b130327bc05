"""Reference SQL for the final state of the `cytoweave.queries.streams` tables after all input is processed."""

from cytoweave.queries.common_sql import (
    BEAD_BINS,
    BEAD_COUNTS,
    DROPLET_COUNTS,
    DROPLET_METRICS,
)

CELL_QC_STATUS = f"""
WITH {DROPLET_METRICS},
latest AS (
    SELECT cell_id, max(sequenced_at) AT TIME ZONE 'UTC' AS last_sequenced_at
    FROM droplet_counts SEMI JOIN genes USING (gene_idx) WHERE umis > 0 GROUP BY cell_id
)
SELECT cell_id, n_count, n_feature, percent_mt, n_feature BETWEEN 201 AND 2499 AND percent_mt < 5 AS passes,
       last_sequenced_at
FROM metrics JOIN latest USING (cell_id)"""

DETECTED_GENE_MOMENTS = f"""
WITH {DROPLET_COUNTS}
SELECT gene_idx, count(*) AS n_detected, sum(umis)::BIGINT AS total_umis, sum(umis) / n AS mean,
       (n * sum(umis::HUGEINT * umis) - sum(umis) * sum(umis)) / n / nullif(n - 1, 0) AS variance
FROM counts, (SELECT count(*) AS n FROM droplets) GROUP BY gene_idx, n"""

DAILY_YIELD = """
SELECT sample_id, coalesce(strftime(sequenced_at AT TIME ZONE 'UTC', '%Y-%m-%d'), 'unknown') AS run_day,
       count(*) AS n_rows,
       count(*) FILTER ((umis > 0) IS NOT TRUE) AS n_unusable,
       coalesce(sum(umis) FILTER (umis > 0), 0)::BIGINT AS total_umis,
       count(DISTINCT cell_id) FILTER (umis > 0) AS n_cells
FROM droplet_counts GROUP BY ALL"""

CURRENT_ANNOTATIONS = """
SELECT cell_id, field_name, field_value, note_id, noted_at AT TIME ZONE 'UTC' AS noted_at
FROM (
    SELECT * FROM cell_notes SEMI JOIN droplets USING (cell_id)
    QUALIFY row_number() OVER (PARTITION BY cell_id, field_name ORDER BY noted_at DESC NULLS LAST, note_id DESC) = 1
)
WHERE field_value IS NOT NULL"""

GRID_DEPTHS = f"""
WITH {BEAD_COUNTS}, {BEAD_BINS}
SELECT slice_id, bin_x, bin_y, n_beads, sum(umis)::BIGINT AS total_umis, sum(umis) / n_beads AS mean_depth
FROM counts JOIN binned USING (slice_id, barcode) JOIN bins USING (slice_id, bin_x, bin_y) GROUP BY 1, 2, 3, 4"""
