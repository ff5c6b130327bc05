"""Common table expressions shared by the DuckDB reference queries."""

DROPLET_COUNTS = """
counts AS (
    SELECT cell_id, gene_idx, sum(umis)::BIGINT AS umis
    FROM droplet_counts SEMI JOIN droplets USING (cell_id) SEMI JOIN genes USING (gene_idx)
    WHERE umis > 0 GROUP BY ALL
),
normalized AS (
    SELECT *, ln(1 + 10000 * (umis / sum(umis) OVER (PARTITION BY cell_id))) AS value FROM counts
)"""

IS_MITOCHONDRIAL = "(starts_with(symbol, 'MT-') OR starts_with(symbol, 'MT_'))"

DROPLET_METRICS = f"""{DROPLET_COUNTS},
metrics AS (
    SELECT cell_id, sample_id, coalesce(sum(umis), 0)::BIGINT AS n_count, count(umis) AS n_feature,
           100 * sum(if({IS_MITOCHONDRIAL}, umis, 0)) / sum(umis) AS percent_mt
    FROM droplets LEFT JOIN counts USING (cell_id) LEFT JOIN genes USING (gene_idx) GROUP BY ALL
)"""

ATLAS_COUNTS = """
atlas AS (
    SELECT cell_id, feature, sum(umis)::BIGINT AS umis FROM atlas_counts SEMI JOIN atlas_cells USING (cell_id)
    WHERE umis > 0 AND feature IS NOT NULL GROUP BY ALL
),
atlas_normalized AS (
    SELECT *, ln(1 + 10000 * (umis / sum(umis) OVER (PARTITION BY cell_id))) AS value FROM atlas
)"""

LATENT_CELLS = """
latent_cells AS (
    SELECT *, latent::DOUBLE[] AS vec FROM atlas_cells
    WHERE len(latent) = 30 AND len([v FOR v IN latent IF isfinite(v)]) = 30
)"""

HAS_COORDINATES = "isfinite(x) AND isfinite(y)"

_SPATIAL_COUNTS = """
counts AS (
    SELECT slice_id, barcode, feature, sum(umis)::BIGINT AS umis
    FROM {kind}_counts SEMI JOIN {kind}s USING (slice_id, barcode)
    WHERE umis > 0 AND feature IS NOT NULL GROUP BY ALL
),
normalized AS (
    SELECT *, ln(1 + 10000 * (umis / sum(umis) OVER (PARTITION BY slice_id, barcode))) AS value FROM counts
),
totals AS (
    SELECT {kind}s.*, coalesce(n_count, 0) AS n_count, coalesce(n_feature, 0) AS n_feature
    FROM {kind}s LEFT JOIN (
        SELECT slice_id, barcode, sum(umis)::BIGINT AS n_count, count(*) AS n_feature FROM counts GROUP BY ALL
    ) USING (slice_id, barcode)
)"""
SPOT_COUNTS = _SPATIAL_COUNTS.format(kind="spot")
BEAD_COUNTS = _SPATIAL_COUNTS.format(kind="bead")

_GRID_BIN = """least(99, floor(coalesce(
    100 * ({axis} - min({axis}) OVER s) / nullif(max({axis}) OVER s - min({axis}) OVER s, 0), 0
)))::INT AS bin_{axis}"""

BEAD_BINS = f"""
binned AS (
    SELECT slice_id, barcode, x, y, {_GRID_BIN.format(axis="x")}, {_GRID_BIN.format(axis="y")}
    FROM beads WHERE {HAS_COORDINATES} WINDOW s AS (PARTITION BY slice_id)
),
bins AS (
    SELECT slice_id, bin_x, bin_y, count(*) AS n_beads, avg(x) AS mean_x, avg(y) AS mean_y FROM binned GROUP BY ALL
)"""

# -log10 of the two-sided normal tail probability for z >= 0. The tail is sqrt(2/pi) * exp(-z^2/2) times the integral of
# exp(-z*t - t^2/2) over t > 0, evaluated with the trapezoid rule after substituting t = exp(u).
NEG_LOG10_TAIL = """greatest(0, (z * z / 2 - ln(sqrt(2 / pi()) / 8 * list_sum(
    [exp(u / 8 - z * exp(u / 8) - exp(u / 4) / 2) FOR u IN range(-320, 24)]))) / ln(10))"""
