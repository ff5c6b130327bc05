"""SQL equivalents of `cytoweave.queries.tissue` queries, where expressible. Moran's I is summed over all pairs."""

from cytoweave.queries.common_sql import (
    BEAD_BINS,
    BEAD_COUNTS,
    HAS_COORDINATES,
    NEG_LOG10_TAIL,
    SPOT_COUNTS,
)
from cytoweave.queries.loading_sql import SCALE_FACTOR
from cytoweave.queries.markers_sql import REGION_MARKERS
from cytoweave.queries.residuals_sql import RESIDUALS

BEAD_DEPTHS = f"""
WITH {BEAD_COUNTS}
SELECT slice_id, barcode, x, y, n_count, ln(nullif(n_count, 0)) AS log_n_count FROM totals"""

BEAD_LOG_DEPTHS = f"""
SELECT slice_id, count(value) AS n_beads, min(value) AS minimum, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS maximum, avg(value) AS mean
FROM (SELECT slice_id, log_n_count AS value FROM ({BEAD_DEPTHS})) GROUP BY ALL"""

REGION_DEPTHS = f"""
WITH {SPOT_COUNTS}
SELECT slice_id, region_no, count(*) AS n_spots, min(n_count)::DOUBLE AS minimum,
       quantile_cont(n_count, 0.25) AS q25, quantile_cont(n_count, 0.5) AS median,
       quantile_cont(n_count, 0.75) AS q75, max(n_count)::DOUBLE AS maximum, avg(n_count) AS mean
FROM totals WHERE region_no IS NOT NULL GROUP BY ALL"""

REGION_MARKER_VALUES = f"""
WITH best AS (
    SELECT slice_id, feature, row_number() OVER (
               PARTITION BY slice_id ORDER BY round(neg_log10_p, 6) DESC, round(avg_log2fc, 6) DESC, feature
           )::INT AS rank
    FROM ({REGION_MARKERS}) QUALIFY rank <= 3
), {SPOT_COUNTS}
SELECT slice_id, barcode, rank, feature, x, y, coalesce(value, 0) AS value
FROM spots JOIN best USING (slice_id) LEFT JOIN normalized USING (slice_id, barcode, feature) WHERE {HAS_COORDINATES}"""

CORTEX_SPOTS = f"""
WITH {SPOT_COUNTS}
SELECT slice_id, barcode, region_no, x, y, n_count, n_feature FROM totals
WHERE region_no IN (1, 2, 3, 4, 6, 7) AND (
    isfinite(y) AND y < 2719 OR isfinite(x) AND x > 7835 OR {HAS_COORDINATES} AND 3648 * x + 2755 * y > 43977305
) IS NOT TRUE"""

IMAGE_EXPRESSION = f"""
WITH {SPOT_COUNTS},
scales AS (SELECT slice_id, {SCALE_FACTOR.format(key="lowres")} AS scale FROM slices)
SELECT slice_id, barcode, feature, x * scale AS image_x, y * scale AS image_y, coalesce(value, 0) AS value
FROM (SELECT *, unnest(['Qelm', 'Zuvr', 'Vyxo1']) AS feature FROM spots WHERE {HAS_COORDINATES})
LEFT JOIN normalized USING (slice_id, barcode, feature) LEFT JOIN scales USING (slice_id)"""

REGION_LABELS = f"""
WITH placed AS (SELECT * FROM spots WHERE {HAS_COORDINATES}),
bounds AS (SELECT slice_id, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM placed GROUP BY ALL)
SELECT slice_id, region_no, count(*) AS n_spots, median(x) AS label_x, median(y) AS label_y,
       region_no IN (1, 6, 13) AS highlighted, x_min, x_max, y_min, y_max
FROM placed JOIN bounds USING (slice_id) WHERE region_no IS NOT NULL GROUP BY ALL"""

CAPPED_EXPRESSION = f"""
WITH {BEAD_COUNTS},
dense AS (
    SELECT slice_id, barcode, feature, x, y, value
    FROM (SELECT *, unnest(['Qelm', 'Zuvr', 'Vyxo1', 'Jarq2', 'Wolx3', 'Xemb4']) AS feature
          FROM beads WHERE {HAS_COORDINATES})
    LEFT JOIN normalized USING (slice_id, barcode, feature)
),
cutoffs AS (SELECT slice_id, feature, quantile_cont(value, 0.95) AS cutoff FROM dense GROUP BY ALL)
SELECT slice_id, barcode, feature, x, y, cutoff, least(coalesce(value, 0), cutoff) AS capped
FROM dense JOIN cutoffs USING (slice_id, feature)"""

GRID_AVERAGES = f"""
WITH {BEAD_COUNTS}, {BEAD_BINS}
SELECT slice_id, bin_x, bin_y, feature, n_beads, mean_x, mean_y, sum(umis) / n_beads AS mean_count
FROM counts JOIN binned USING (slice_id, barcode) JOIN bins USING (slice_id, bin_x, bin_y)
GROUP BY 1, 2, 3, 4, 5, 6, 7"""

# Requires the CTEs ranked (from RESIDUALS), points(slice_id, point, x, y) and
# measured(slice_id, point, feature, value).
_MORANS_I = """
weights AS (
    SELECT slice_id, point, other, closeness / nullif(sum(closeness) OVER (PARTITION BY slice_id, point), 0) AS w
    FROM (
        SELECT slice_id, a.point, b.point AS other,
               coalesce(1 / nullif((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2, 0), 0) AS closeness
        FROM points a JOIN points b USING (slice_id)
    )
),
weight_rows AS (
    SELECT slice_id, point, list(coalesce(w, 0) ORDER BY other) AS ws, count(w) > 0 AS linked FROM weights GROUP BY ALL
),
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY slice_id, feature) AS v FROM measured),
profiles AS (SELECT slice_id, feature, list(v ORDER BY point) AS vs FROM centred GROUP BY ALL),
summed AS (
    SELECT slice_id, feature, count(*) AS n, count(*) * sum(v ^ 4) / sum(v * v) ^ 2 AS kurtosis,
           if(bool_and(linked) AND max(v) - min(v) > 1e-12,
              sum(v * list_dot_product(ws, vs)) / sum(v * v), NULL) AS morans_i
    FROM centred JOIN weight_rows USING (slice_id, point) JOIN profiles USING (slice_id, feature) GROUP BY ALL
),
statistics AS (
    SELECT slice_id, feature, coalesce(n, 0) AS n, kurtosis, morans_i
    FROM ranked LEFT JOIN summed USING (slice_id, feature) WHERE rank <= 1000
)"""

_SINGLE_POINTS = f"""{RESIDUALS},
points AS (SELECT slice_id, barcode AS point, x, y FROM depths WHERE {HAS_COORDINATES}),
measured AS (
    SELECT slice_id, barcode AS point, feature, narrow AS value FROM residuals JOIN ranked USING (slice_id, feature)
    WHERE rank <= 1000 AND {HAS_COORDINATES}
),
{_MORANS_I}"""

SPOT_AUTOCORRELATION = f"""
WITH {SPOT_COUNTS}, {_SINGLE_POINTS}
SELECT slice_id, feature, n AS n_points, morans_i FROM statistics"""

BEAD_AUTOCORRELATION = f"""
WITH {BEAD_COUNTS}, {_SINGLE_POINTS}
SELECT slice_id, feature, n AS n_points, morans_i FROM statistics"""

TOP_SPATIAL_GENES = f"""
WITH {SPOT_COUNTS}, {_SINGLE_POINTS},
both_ways AS (
    SELECT a.slice_id, a.point, sum((a.w + b.w) ^ 2) / 2 AS s1, sum(a.w + b.w) ^ 2 AS s2
    FROM weights a JOIN weights b ON a.slice_id = b.slice_id AND a.point = b.other AND a.other = b.point GROUP BY ALL
),
spread AS (
    SELECT *, (n * ((n * n - 3 * n + 3) * s1 - n * s2 + 3 * n * n)
               - kurtosis * (n * (n - 1) * s1 - 2 * n * s2 + 6 * n * n))
              / ((n - 1) * (n - 2) * (n - 3)) / (n * n) - 1 / (n - 1) ^ 2 AS variance
    FROM statistics JOIN (SELECT slice_id, sum(s1) AS s1, sum(s2) AS s2 FROM both_ways GROUP BY ALL) USING (slice_id)
    WHERE n >= 4 AND morans_i IS NOT NULL
),
scored AS (
    SELECT *, (morans_i + 1 / (n - 1)) / sqrt(variance) AS z_score, abs(z_score) AS z FROM spread WHERE variance > 1e-13
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY slice_id ORDER BY round(z, 9) DESC, feature)::INT AS rank FROM scored
    QUALIFY rank <= 6
)
SELECT slice_id, rank, feature, morans_i, z_score, {NEG_LOG10_TAIL} AS neg_log10_p FROM best"""

BINNED_AUTOCORRELATION = f"""
WITH {BEAD_COUNTS}, {BEAD_BINS}, {RESIDUALS},
members AS (SELECT *, bin_x * 100 + bin_y AS point FROM binned SEMI JOIN depths USING (slice_id, barcode)),
points AS (SELECT slice_id, point, avg(x) AS x, avg(y) AS y FROM members GROUP BY ALL),
measured AS (
    SELECT slice_id, point, feature, avg(narrow) AS value
    FROM residuals JOIN ranked USING (slice_id, feature) JOIN members USING (slice_id, barcode)
    WHERE rank <= 1000 GROUP BY ALL
),
{_MORANS_I}
SELECT slice_id, feature, n AS n_bins, morans_i FROM statistics"""

SPATIAL_GENE_VALUES = f"""
WITH best AS (
    SELECT slice_id, feature, row_number() OVER (PARTITION BY slice_id ORDER BY morans_i DESC, feature)::INT AS rank
    FROM ({BINNED_AUTOCORRELATION}) WHERE morans_i IS NOT NULL QUALIFY rank <= 6
), {BEAD_COUNTS}
SELECT slice_id, barcode, rank, feature, x, y,
       least(coalesce(value, 0), quantile_cont(value, 0.95) OVER (PARTITION BY slice_id, feature)) AS capped
FROM beads JOIN best USING (slice_id) LEFT JOIN normalized USING (slice_id, barcode, feature) WHERE {HAS_COORDINATES}"""
