"""Reference SQL for `cytoweave.queries.markers`, computed on the dense matrix."""

from cytoweave.queries.common_sql import (
    DROPLET_COUNTS,
    IS_MITOCHONDRIAL,
    NEG_LOG10_TAIL,
    SPOT_COUNTS,
)
from cytoweave.queries.residuals_sql import CORRECTED_COUNTS

# Requires the CTEs members(scope, cell, side) and levels(scope, cell, feature, level), with levels limited to members.
_TESTED = f"""
dense AS (
    SELECT scope, feature, side, coalesce(level, 0) AS level, count(*) AS copies
    FROM members JOIN (SELECT DISTINCT scope, feature FROM levels) USING (scope)
    LEFT JOIN levels USING (scope, cell, feature) GROUP BY ALL
),
ties AS (
    SELECT scope, feature, level, sum(copies)::DOUBLE AS tied,
           sum(sum(copies)) OVER (PARTITION BY scope, feature ORDER BY level) - (tied - 1) / 2 AS mid_rank
    FROM dense GROUP BY scope, feature, level
),
overall AS (
    SELECT scope, feature, sum(tied) AS n, sum(tied * level) AS level_sum, sum(if(level > 0, tied, 0)) AS detected,
           sum(tied * tied * tied - tied) AS tie_term
    FROM ties GROUP BY ALL
),
sides AS (
    SELECT scope, feature, side, sum(copies)::DOUBLE AS n_1, sum(copies * level) AS level_sum_1,
           sum(if(level > 0, copies, 0)) AS detected_1, sum(copies * mid_rank) - n_1 * (n_1 + 1) / 2 AS wins
    FROM dense JOIN ties USING (scope, feature, level) GROUP BY scope, feature, side
),
effects AS (
    SELECT scope, feature, side, n - n_1 AS n_2, detected_1 / n_1 AS pct_1, (detected - detected_1) / n_2 AS pct_2,
           log2((level_sum_1 + 1) / n_1) - log2((level_sum - level_sum_1 + 1) / n_2) AS avg_log2fc,
           greatest(pct_1, pct_2) >= 0.01 AND abs(avg_log2fc) >= 0.1 AS testable, wins / (n_1 * n_2) AS auc,
           n_1 * n_2 / 12 * (n + 1 - tie_term / (n * (n - 1))) AS variance,
           if(variance > 0, greatest(abs(wins - n_1 * n_2 / 2) - 0.5, 0) / sqrt(variance), 0) AS z
    FROM sides JOIN overall USING (scope, feature) WHERE n > n_1
),
tested AS (SELECT *, {NEG_LOG10_TAIL} AS neg_log10_p FROM effects WHERE testable)"""

# Requires the CTEs members(scope, cell, side) and entries(scope, cell, feature, umis).
_COMPARED = f"""
levels AS (
    SELECT scope, cell, feature, umis / sum(umis) OVER (PARTITION BY scope, cell) * 10000 AS level
    FROM entries SEMI JOIN members USING (scope, cell)
), {_TESTED}"""

_GATES = f"""{DROPLET_COUNTS},
members AS (SELECT 0 AS scope, cell_id AS cell, {{side}} AS side FROM droplets WHERE side IS NOT NULL),
entries AS (SELECT 0 AS scope, cell_id AS cell, gene_idx AS feature, umis FROM counts),
{_COMPARED}"""

_WILCOXON = """pct_1, pct_2, avg_log2fc, neg_log10_p,
if(neg_log10_p - log10({n}) > 300, 0, least(1, pow(10, log10({n}) - neg_log10_p))) AS p_val_adj"""
_GENE_WILCOXON = _WILCOXON.format(n="(SELECT count(*) FROM genes)")

FOLD_CHANGES = f"""
WITH {_GATES.format(side="gate")}
SELECT side AS gate, feature AS gene_idx, pct_1, pct_2, avg_log2fc, testable FROM effects"""

MARKERS_AGAINST_REST = f"""
WITH {_GATES.format(side="gate = 2")}
SELECT feature AS gene_idx, {_GENE_WILCOXON} FROM tested WHERE side"""

MARKERS_BETWEEN_GATES = f"""
WITH {_GATES.format(side="if(gate IN (0, 3, 5), gate = 5, NULL)")}
SELECT feature AS gene_idx, {_GENE_WILCOXON} FROM tested WHERE side"""

POSITIVE_MARKERS = f"""
WITH {_GATES.format(side="gate")}
SELECT side AS gate, feature AS gene_idx, {_GENE_WILCOXON} FROM tested WHERE avg_log2fc >= 0.1 AND neg_log10_p > 2"""

MARKER_POWER = f"""
WITH {_GATES.format(side="gate = 0")}
SELECT feature AS gene_idx, pct_1, pct_2, avg_log2fc, auc, 2 * abs(auc - 0.5) AS power
FROM effects WHERE side AND testable AND avg_log2fc >= 0.25"""

_TOP_MARKERS = f"""{DROPLET_COUNTS},
rich AS (SELECT * FROM counts QUALIFY count(*) OVER (PARTITION BY cell_id) >= 200),
entries AS (
    SELECT 0 AS scope, cell_id AS cell, gene_idx AS feature, umis FROM rich
    QUALIFY count(*) OVER (PARTITION BY gene_idx) >= 3
),
members AS (
    SELECT scope, cell, gate AS side FROM entries JOIN droplets ON cell = cell_id JOIN genes ON feature = gene_idx
    WHERE gate IS NOT NULL GROUP BY ALL
    HAVING count(*) BETWEEN 201 AND 2499 AND 100 * sum(if({IS_MITOCHONDRIAL}, umis, 0)) < 5 * sum(umis)
),
{_COMPARED},
best AS (
    SELECT side AS gate, row_number() OVER (
               PARTITION BY side ORDER BY round(neg_log10_p, 6) DESC, round(avg_log2fc, 6) DESC, gene_idx
           )::INT AS rank, gene_idx, symbol, avg_log2fc, neg_log10_p
    FROM tested JOIN genes ON feature = gene_idx WHERE avg_log2fc > 1 AND neg_log10_p > 2 QUALIFY rank <= 10
)"""

TOP_MARKERS = f"WITH {_TOP_MARKERS} SELECT * FROM best"

MARKER_HEATMAP = f"""
WITH {_TOP_MARKERS},
shown AS (
    SELECT gene_idx AS feature, row_number() OVER (ORDER BY min([gate, rank]))::INT AS gene_pos FROM best
    GROUP BY gene_idx
),
placed AS (SELECT *, row_number() OVER (ORDER BY side, cell) AS cell_pos FROM members),
grid AS (
    SELECT *, ln(1 + coalesce(level, 0)) AS value
    FROM (FROM placed, shown) LEFT JOIN levels USING (scope, cell, feature)
)
SELECT cell AS cell_id, feature AS gene_idx, side AS gate, cell_pos, gene_pos,
       if(sd > 0, least((value - mean) / sd, 10), 0) AS scaled
FROM grid JOIN (SELECT feature, avg(value) AS mean, stddev_samp(value) AS sd FROM grid GROUP BY ALL) USING (feature)"""

_REGIONS = """
members AS (SELECT slice_id AS scope, barcode AS cell, region_no AS side FROM {spots} WHERE region_no IN (5, 6))"""

_WILCOXON_BY_SLICE = f"""
SELECT scope AS slice_id, feature, {_WILCOXON.format(n="n_features")}
FROM tested JOIN (SELECT scope, count(DISTINCT feature) AS n_features FROM entries GROUP BY ALL) USING (scope)
WHERE side = 5"""

REGION_MARKERS = f"""
WITH {SPOT_COUNTS}, {_REGIONS.format(spots="spots")},
entries AS (SELECT slice_id AS scope, barcode AS cell, feature, umis FROM counts),
{_COMPARED} {_WILCOXON_BY_SLICE}"""

CORRECTED_REGION_MARKERS = f"""
WITH entries AS (SELECT slice_id AS scope, barcode AS cell, feature, corrected AS level FROM ({CORRECTED_COUNTS})),
{SPOT_COUNTS}, {_REGIONS.format(spots="(FROM totals WHERE n_count > 0)")},
levels AS (FROM entries SEMI JOIN members USING (scope, cell)),
{_TESTED} {_WILCOXON_BY_SLICE}"""

EXPRESSION_DISTRIBUTIONS = f"""
WITH {DROPLET_COUNTS},
chosen AS (
    SELECT symbol, if(symbol IN ('XAPH4', 'QOVA1'), 'data', 'counts') AS layer, min(gene_idx) AS gene_idx FROM genes
    WHERE symbol IN ('XAPH4', 'QOVA1', 'QIZ', 'ZUND8A') GROUP BY ALL
),
dense AS (
    SELECT gate, symbol, layer, coalesce(if(layer = 'data', value, umis), 0) AS shown,
           least(19, floor(2 * if(layer = 'data', shown, ln(1 + shown)))) AS bin
    FROM (FROM droplets, chosen) LEFT JOIN normalized USING (cell_id, gene_idx) WHERE gate IS NOT NULL
)
SELECT gate, symbol, layer, count(*) AS n_cells, quantile_cont(shown, 0.25) AS q25, quantile_cont(shown, 0.5) AS median,
       quantile_cont(shown, 0.75) AS q75, max(shown) AS maximum,
       [{", ".join(f"count(*) FILTER (bin = {bin_idx})" for bin_idx in range(20))}] AS histogram
FROM dense GROUP BY gate, symbol, layer"""
