"""Brute-force reference SQL for the queries in `cytoweave.queries.neighborhoods` that can be expressed in SQL."""

from cytoweave.queries.common_sql import ATLAS_COUNTS, LATENT_CELLS

_NEAREST = f"""{LATENT_CELLS},
nearest AS (
    SELECT cell_id,
           row_number() OVER (PARTITION BY cell_id ORDER BY cell_id <> neighbor_id, distance, neighbor_id)::INT AS rank,
           neighbor_id, distance
    FROM (
        SELECT a.cell_id, b.cell_id AS neighbor_id, list_distance(a.vec[:10], b.vec[:10]) AS distance
        FROM latent_cells a, latent_cells b
    )
    QUALIFY rank <= 20
)"""

NEAREST_NEIGHBORS = f"WITH {_NEAREST} SELECT * FROM nearest"

SHARED_NEIGHBORS = f"""
WITH {_NEAREST}
SELECT a.cell_id AS src, b.cell_id AS dst, count(*)::INT AS shared,
       count(*) / (2 * (SELECT max(rank) FROM nearest) - count(*)) AS weight
FROM nearest a JOIN nearest b USING (neighbor_id) WHERE a.cell_id < b.cell_id GROUP BY 1, 2 HAVING weight >= 1 / 15"""

GROUP_LABEL_POSITIONS = f"""
WITH {LATENT_CELLS},
stacked AS (
    SELECT vec, unnest(['subclass', 'celltype', 'donor']) AS group_by, unnest([subclass, celltype, donor]) AS label
    FROM latent_cells
)
SELECT group_by, label, count(*) AS n_cells, median(vec[1]) AS label_1, median(vec[2]) AS label_2
FROM stacked WHERE label IS NOT NULL GROUP BY ALL"""

EMBEDDED_EXPRESSION = f"""
WITH {LATENT_CELLS}, {ATLAS_COUNTS}
SELECT cell_id, feature, vec[1] AS pos_1, vec[2] AS pos_2, coalesce(value, 0) AS value
FROM (SELECT *, unnest(['Qelm', 'Zuvr', 'Vyxo1']) AS feature FROM latent_cells)
LEFT JOIN atlas_normalized USING (cell_id, feature)"""
