"""Reference SQL for the queries in `cytoweave.queries.residuals` that can be expressed in SQL."""

from cytoweave.queries.common_sql import SPOT_COUNTS

RESIDUALS = """
depths AS (
    SELECT slice_id, barcode, x, y, n_count AS depth, count(*) OVER s AS n, sum(n_count) OVER s AS all_depth,
           median(n_count) OVER s AS median_depth
    FROM totals WHERE n_count > 0 WINDOW s AS (PARTITION BY slice_id)
),
taken AS (SELECT slice_id, feature, sum(umis) AS total FROM counts GROUP BY ALL HAVING count(*) >= 5),
residuals AS (
    SELECT depths.*, feature, total, coalesce(umis, 0) AS observed, depth * total / all_depth AS mu,
           (observed - mu) / sqrt(mu + mu * mu / 100) AS residual,
           greatest(least(residual, sqrt(n)), -sqrt(n)) AS wide,
           greatest(least(residual, sqrt(n / 30)), -sqrt(n / 30)) AS narrow
    FROM depths JOIN taken USING (slice_id) LEFT JOIN counts USING (slice_id, barcode, feature)
),
ranked AS (
    SELECT slice_id, feature, var_samp(wide) AS residual_variance,
           row_number() OVER (PARTITION BY slice_id ORDER BY round(var_samp(wide), 9) DESC, feature)::INT AS rank
    FROM residuals GROUP BY slice_id, feature
)"""

CENTRED_RESIDUALS = f"""
WITH {SPOT_COUNTS}, {RESIDUALS}
SELECT slice_id, barcode, feature, mu, centre, narrow - centre AS residual
FROM residuals JOIN (SELECT slice_id, feature, avg(narrow) AS centre FROM residuals GROUP BY ALL)
USING (slice_id, feature)
WHERE observed > 0"""

RESIDUAL_RANKING = (
    f"WITH {SPOT_COUNTS}, {RESIDUALS} SELECT * FROM ranked WHERE rank <= 3000"
)

CORRECTED_COUNTS = f"""
WITH {SPOT_COUNTS}, {RESIDUALS},
restated AS (
    SELECT *, median_depth * total / all_depth AS m,
           floor(m + residual * sqrt(m + m * m / 100) + 0.5)::BIGINT AS corrected
    FROM residuals
)
SELECT slice_id, barcode, feature, corrected, ln(1 + corrected) AS value FROM restated WHERE corrected > 0"""

UNION_VARIABLE_FEATURES = f"""
WITH {SPOT_COUNTS}, {RESIDUALS},
firsts AS (
    SELECT feature, min([slice_id, rank]) FILTER (rank <= 3000) AS place, count(*) FILTER (rank <= 3000) AS n_lists,
           count(*) = (SELECT count(DISTINCT slice_id) FROM ranked) AS in_all_slices
    FROM ranked GROUP BY feature
)
SELECT feature, row_number() OVER (ORDER BY place)::INT AS merged_rank, place[1] AS first_slice_id, n_lists,
       in_all_slices
FROM firsts WHERE n_lists > 0"""

DEPTH_CORRELATIONS = f"""
WITH {SPOT_COUNTS}, {RESIDUALS}
SELECT slice_id, feature, avg(observed) AS mean_count,
       nullif(corr(depth, ln(1 + 10000 * (observed / depth))), 'nan') AS r_log,
       nullif(corr(depth, narrow), 'nan') AS r_residual
FROM residuals GROUP BY ALL"""
