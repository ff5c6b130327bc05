"""The DuckDB SQL equivalent of `cytoweave.plans.group_summary`."""

from cytoweave.queries.common_sql import DROPLET_COUNTS

GATE_GENE_MEANS = f"""
WITH {DROPLET_COUNTS},
kept AS (
    SELECT cell_id, gate, count(*) OVER (PARTITION BY gate) AS n_cells FROM droplets
    WHERE gate IS NOT NULL AND cell_id IN (SELECT cell_id FROM counts GROUP BY ALL HAVING count(*) BETWEEN 201 AND 2499)
)
SELECT gate, gene_idx, n_cells, count(*) AS n_detected, sum(value) / n_cells AS mean_value
FROM kept JOIN normalized USING (cell_id) GROUP BY gate, gene_idx, n_cells"""
