"""Reference SQL for `cytoweave.queries.quality`."""

from cytoweave.queries.common_sql import DROPLET_METRICS

CELL_METRICS = f"WITH {DROPLET_METRICS} SELECT * FROM metrics"

QC_FAILURES_PER_SAMPLE = f"""
WITH {DROPLET_METRICS},
judged AS (SELECT *, n_feature > 200 AND n_feature < 2500 AND percent_mt < 5 AS kept FROM metrics)
SELECT sample_id, count(*) AS n_cells, count(*) FILTER (n_feature <= 200) AS too_few,
       count(*) FILTER (n_feature >= 2500) AS too_many,
       count(*) FILTER (n_feature BETWEEN 201 AND 2499 AND NOT kept) AS high_mt, count(*) FILTER (kept) AS n_kept,
       sum(if(kept, n_feature, 0))::BIGINT AS kept_entries, sum(if(kept, n_count, 0))::BIGINT AS kept_umis
FROM judged GROUP BY ALL"""

METRIC_DISTRIBUTIONS = f"""
WITH {DROPLET_METRICS},
stacked AS (
    SELECT sample_id, unnest(['n_count', 'n_feature', 'percent_mt']) AS metric,
           unnest([n_count, n_feature, percent_mt]) AS value
    FROM metrics
)
SELECT sample_id, metric, count(value) AS n_cells, min(value) AS minimum, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS maximum, avg(value) AS mean
FROM stacked GROUP BY ALL"""

METRIC_CORRELATIONS = f"""
WITH {DROPLET_METRICS}
SELECT sample_id, count(*) AS n_cells, nullif(corr(n_count, percent_mt), 'nan') AS r_count_mt,
       nullif(corr(n_count, n_feature), 'nan') AS r_count_feature
FROM metrics WHERE n_count > 0 GROUP BY ALL"""
