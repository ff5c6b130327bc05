"""DuckDB reference implementations of the `cytoweave.queries.expression` queries that can be expressed in SQL."""

from cytoweave.queries.common_sql import DROPLET_COUNTS

_MOMENTS = f"""{DROPLET_COUNTS},
dense AS (
    SELECT gene_idx, coalesce(umis, 0) AS umis, coalesce(value, 0) AS value
    FROM (SELECT cell_id, gene_idx FROM droplets, genes) LEFT JOIN normalized USING (cell_id, gene_idx)
),
moments AS (
    SELECT gene_idx, count(*) FILTER (umis > 0) AS n_detected, sum(umis) / count(*) AS mean, var_samp(umis) AS variance,
           avg(value) AS norm_mean, var_samp(value) AS norm_variance
    FROM genes LEFT JOIN dense USING (gene_idx) GROUP BY ALL
)"""

LOG_NORMALIZED = (
    f"WITH {DROPLET_COUNTS} SELECT cell_id, gene_idx, value FROM normalized"
)

GENE_MOMENTS = f"WITH {_MOMENTS} SELECT * FROM moments"

SCALED_VALUES = f"""
WITH {_MOMENTS}
SELECT cell_id, gene_idx, if(norm_variance > 0, least((value - norm_mean) / sqrt(norm_variance), 10), 0) AS scaled,
       if(norm_variance > 0, -norm_mean / sqrt(norm_variance), 0) AS scaled_zero
FROM normalized JOIN moments USING (gene_idx)"""

VARIABLE_GENES = f"""
WITH {_MOMENTS},
varying AS (SELECT *, log10(mean) AS x FROM moments WHERE variance > 0),
points AS (SELECT x, avg(log10(variance)) AS y, count(*) AS copies FROM varying GROUP BY x),
pairs AS (
    SELECT own.x, other.y, other.copies, other.x - own.x AS d,
           sum(other.copies) OVER (PARTITION BY own.x ORDER BY abs(other.x - own.x)) AS nearer
    FROM points own, points other
),
reaches AS (
    SELECT x, min(abs(d)) AS h FROM pairs WHERE nearer >= (SELECT ceil(0.3 * count(*)) FROM varying) GROUP BY x
),
weighted AS (
    SELECT x, y, d, if(d = 0, 0, d / h) AS u, copies * pow(1 - pow(abs(u), 3), 3) AS w
    FROM pairs JOIN reaches USING (x) WHERE abs(d) < h OR d = 0
),
sums AS (
    SELECT x, count(*) AS n, max(y) FILTER (d = 0) AS own_y, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ^ 2) AS s2,
           sum(w * u ^ 3) AS s3, sum(w * u ^ 4) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ^ 2 * y) AS t2
    FROM weighted GROUP BY x
),
trend AS (
    SELECT x, s2 * s4 - s3 * s3 AS c0, s2 * s3 - s1 * s4 AS c1, s1 * s3 - s2 * s2 AS c2,
           if(n <= 3, own_y, (t0 * c0 + t1 * c1 + t2 * c2) / (s0 * c0 + s1 * c1 + s2 * c2)) AS fit,
           pow(10, fit) AS expected_variance
    FROM sums
),
scored AS (
    SELECT gene_idx, mean, variance, expected_variance,
           sum(least((umis - mean) / sqrt(expected_variance), sqrt((SELECT count(*) FROM droplets))) ^ 2)
               / (count(*) - 1) AS score
    FROM varying JOIN trend USING (x) JOIN dense USING (gene_idx) GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, gene_idx)::INT AS rank,
       rank <= 2000 AS is_variable, rank <= 10 AS is_top10
FROM scored"""
