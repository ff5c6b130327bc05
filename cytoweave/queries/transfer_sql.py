"""Brute-force SQL equivalents of `cytoweave.queries.transfer` queries, where expressible."""

from cytoweave.queries.common_sql import LATENT_CELLS

_ANCHORS = f"""{LATENT_CELLS},
sides AS (
    SELECT cell_id, subclass, subclass IS NOT NULL AS labelled, vec, [v / length FOR v IN vec] AS direction
    FROM (SELECT *, sqrt(list_dot_product(vec, vec)) AS length FROM latent_cells) WHERE length > 0
),
around AS (
    SELECT a.cell_id, a.labelled, b.cell_id AS other, b.labelled AS other_labelled, row_number() OVER (
               PARTITION BY a.cell_id, b.labelled ORDER BY list_distance(a.direction, b.direction), b.cell_id
           ) AS rank
    FROM sides a, sides b QUALIFY rank <= 30
),
neighborhoods AS (SELECT cell_id, list(other) AS others FROM around GROUP BY ALL),
mutual AS (
    SELECT a.cell_id AS ref_cell_id, b.cell_id AS query_cell_id, len(list_intersect(x.others, y.others))::INT AS shared
    FROM around a JOIN around b ON a.cell_id = b.other AND a.other = b.cell_id
    JOIN neighborhoods x ON x.cell_id = a.cell_id JOIN neighborhoods y ON y.cell_id = b.cell_id
    WHERE a.labelled AND NOT b.labelled AND a.rank <= 5 AND b.rank <= 5
),
anchors AS (
    SELECT mutual.*, if(high > low, greatest(0, least(1, (shared - low) / (high - low))), 1) AS score
    FROM mutual, (SELECT quantile_cont(shared, 0.01) AS low, quantile_cont(shared, 0.9) AS high FROM mutual)
)"""

_SCORES = f"""{_ANCHORS},
taken AS (
    SELECT cell.cell_id, ref_cell_id, score, list_distance(cell.vec, site.vec) AS d
    FROM sides cell, anchors JOIN sides site ON site.cell_id = query_cell_id WHERE NOT cell.labelled
    QUALIFY row_number() OVER (PARTITION BY cell.cell_id ORDER BY d, query_cell_id, ref_cell_id) <= 50
),
weighted AS (
    SELECT *, coalesce(1 - exp(-(1 - d / nullif(max(d) OVER (PARTITION BY cell_id), 0)) * score / 4), 0) AS weight
    FROM taken
),
shares AS (
    SELECT weighted.cell_id, subclass,
           if(sum(weight) OVER c > 0, weight / sum(weight) OVER c, 1 / count(*) OVER c) AS share
    FROM weighted JOIN sides ON sides.cell_id = ref_cell_id WINDOW c AS (PARTITION BY weighted.cell_id)
),
scores AS (
    SELECT cell_id, subclass, coalesce(sum(share), 0) AS score
    FROM (FROM (SELECT DISTINCT cell_id FROM shares), (SELECT DISTINCT subclass FROM sides WHERE labelled))
    LEFT JOIN shares USING (cell_id, subclass) GROUP BY ALL
)"""

ANCHORS = f"WITH {_ANCHORS} SELECT * FROM anchors"

CLASS_SCORES = f"WITH {_SCORES} SELECT * FROM scores"

PREDICTED_CLASSES = f"""
WITH {_SCORES}
SELECT cell_id, subclass AS top_subclass, score AS top_score,
       if(round(score, 9) > 0.75, subclass, 'Unassigned') AS predicted_id
FROM scores QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY round(score, 9) DESC, subclass) = 1"""
