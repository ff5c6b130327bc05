"""Reference SQL for `cytoweave.queries.loading` and the matrix folder reader."""

from cytoweave.queries.common_sql import (
    ATLAS_COUNTS,
    BEAD_COUNTS,
    DROPLET_COUNTS,
    HAS_COORDINATES,
    SPOT_COUNTS,
)

FOLDER_CHECKS = r"""
lines AS (
    SELECT folder, file_name, text, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) AS position,
           if(regexp_full_match(text, '[0-9]{1,12}[ \t]+[0-9]{1,12}[ \t]+[0-9]{1,12}'),
              regexp_split_to_array(text, '[ \t]+'), NULL)::BIGINT[] AS numbers
    FROM (SELECT *, trim(line_text, ' ' || chr(9) || chr(13)) AS text FROM matrix_lines)
    WHERE text <> '' AND NOT (file_name = 'matrix.mtx' AND starts_with(text, '%'))
),
sizes AS (
    SELECT folder, count(*) FILTER (file_name = 'genes.tsv') AS gene_lines,
           count(*) FILTER (file_name = 'barcodes.tsv') AS barcode_lines,
           count(*) FILTER (file_name = 'matrix.mtx' AND position > 1) AS entry_lines,
           count(*) FILTER (file_name = 'matrix.mtx') AS matrix_lines,
           any_value(numbers) FILTER (file_name = 'matrix.mtx' AND position = 1) AS declared
    FROM (SELECT DISTINCT folder FROM matrix_lines) LEFT JOIN lines USING (folder) GROUP BY ALL
),
folders AS (
    SELECT *, CASE WHEN least(gene_lines, barcode_lines, matrix_lines) = 0 THEN 'missing_file'
                   WHEN declared IS NULL THEN 'bad_size_line'
                   WHEN declared <> [gene_lines, barcode_lines, entry_lines] THEN 'size_mismatch'
                   ELSE 'ok' END AS status
    FROM sizes
),
entries AS (
    SELECT folder, status, numbers[1] AS gene_pos, numbers[2] AS cell_pos, numbers[3] AS umis,
           coalesce(gene_pos BETWEEN 1 AND gene_lines AND cell_pos BETWEEN 1 AND barcode_lines, false) AS good
    FROM lines JOIN folders USING (folder) WHERE file_name = 'matrix.mtx' AND position > 1
)"""

FOLDER_REPORT = f"""
WITH {FOLDER_CHECKS}
SELECT folder, status, gene_lines, barcode_lines, entry_lines, declared[3] AS declared_entries,
       (SELECT count(*) FROM entries WHERE entries.folder = folders.folder AND NOT good) AS bad_entries
FROM folders"""

FOLDER_COUNTS = f"""
WITH {FOLDER_CHECKS}
SELECT e.folder, cell_pos, gene_pos, b.text AS barcode, string_split(g.text, chr(9))[1] AS accession,
       string_split(g.text, chr(9))[2] AS symbol, sum(umis)::BIGINT AS umis
FROM entries e
JOIN lines b ON b.folder = e.folder AND b.file_name = 'barcodes.tsv' AND b.position = cell_pos
JOIN lines g ON g.folder = e.folder AND g.file_name = 'genes.tsv' AND g.position = gene_pos
WHERE status = 'ok' AND good AND umis > 0 GROUP BY ALL"""

MIN_SUPPORT_CELLS = f"""
WITH {DROPLET_COUNTS},
rich AS (SELECT * FROM counts QUALIFY count(*) OVER (PARTITION BY cell_id) >= 200),
kept AS (SELECT * FROM rich QUALIFY count(*) OVER (PARTITION BY gene_idx) >= 3)
SELECT cell_id, sample_id, barcode, coalesce(sum(umis), 0)::BIGINT AS n_count, count(umis) AS n_feature
FROM droplets SEMI JOIN rich USING (cell_id) LEFT JOIN kept USING (cell_id) GROUP BY ALL"""

SCALE_FACTOR = """CASE WHEN json_valid(scale_factors) THEN
    if(json_type(scale_factors, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
       (scale_factors ->> '$.{key}')::DOUBLE, NULL)
END"""

SLICE_REPORT = f"""
WITH positions AS (
    SELECT slice_id, barcode, x, y FROM spots JOIN slices USING (slice_id) WHERE platform <> 'bead'
    UNION ALL SELECT slice_id, barcode, x, y FROM beads JOIN slices USING (slice_id) WHERE platform = 'bead'
),
delivered AS (
    SELECT spot_counts.* FROM spot_counts JOIN slices USING (slice_id) WHERE platform <> 'bead'
    UNION ALL SELECT bead_counts.* FROM bead_counts JOIN slices USING (slice_id) WHERE platform = 'bead'
),
accepted AS (
    SELECT slice_id, count(*) AS n, count(DISTINCT feature) AS n_features,
           count(DISTINCT (barcode, feature)) AS n_entries,
           sum(umis)::BIGINT AS total_umis
    FROM delivered SEMI JOIN positions USING (slice_id, barcode) WHERE umis > 0 AND feature IS NOT NULL GROUP BY ALL
)
SELECT slice_id, platform,
       (SELECT count(*) FROM positions p WHERE p.slice_id = slices.slice_id) AS n_positions,
       (SELECT count(*) FROM positions p WHERE p.slice_id = slices.slice_id AND {HAS_COORDINATES}) AS n_placed,
       coalesce(n_features, 0) AS n_features, coalesce(n_entries, 0) AS n_entries,
       coalesce(total_umis, 0) AS total_umis,
       (SELECT count(*) FROM delivered d WHERE d.slice_id = slices.slice_id) - coalesce(n, 0) AS rejected_rows,
       {SCALE_FACTOR.format(key="spot")} AS spot_scale,
       {SCALE_FACTOR.format(key="hires")} AS hires_scale,
       {SCALE_FACTOR.format(key="lowres")} AS lowres_scale
FROM slices LEFT JOIN accepted USING (slice_id)"""

ATLAS_LEVELS = f"""
WITH {ATLAS_COUNTS},
stacked AS (
    SELECT cell_id, 'subclass' AS label_column, subclass AS label FROM atlas_cells
    UNION ALL SELECT cell_id, 'celltype', celltype FROM atlas_cells
)
SELECT label_column, label, (row_number() OVER (PARTITION BY label_column ORDER BY label) - 1)::INT AS level_idx,
       count(DISTINCT cell_id) AS n_cells, count(DISTINCT feature) AS n_features,
       coalesce(sum(umis), 0)::BIGINT AS total_umis
FROM stacked LEFT JOIN atlas USING (cell_id) WHERE label IS NOT NULL GROUP BY label_column, label"""

ATLAS_CELL_TOTALS = f"""
WITH {ATLAS_COUNTS}
SELECT cell_id, subclass, celltype, latent, coalesce(n_count, 0) AS n_count, coalesce(n_feature, 0) AS n_feature,
       coalesce(normalized_sum, 0) AS normalized_sum
FROM atlas_cells LEFT JOIN (
    SELECT cell_id, sum(umis)::BIGINT AS n_count, count(*) AS n_feature, sum(value) AS normalized_sum
    FROM atlas_normalized GROUP BY ALL
) USING (cell_id)"""

ROW_VALIDATION_COUNTS = """
SELECT sample_id,
       CASE WHEN cell_id NOT IN (SELECT cell_id FROM droplets) THEN 'unknown_cell'
            WHEN gene_idx NOT IN (SELECT gene_idx FROM genes) THEN 'unknown_gene'
            WHEN umis IS NULL THEN 'null_umis' WHEN umis < 0 THEN 'negative_umis' WHEN umis = 0 THEN 'zero_umis'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, count(DISTINCT (cell_id, gene_idx)) AS n_pairs, coalesce(sum(umis), 0)::BIGINT AS total_umis
FROM droplet_counts GROUP BY 1, 2"""

_MATRIX_SIZE = """(WITH {counts} SELECT '{assay}' AS assay, (SELECT count(*) FROM {cells}) AS n_cells,
    count(DISTINCT {feature}) AS n_features, count(*) AS n_entries, coalesce(sum(umis), 0)::BIGINT AS total_umis
    FROM {table})"""

MATRIX_SIZES = f"""
SELECT *, n_entries / nullif(n_cells * n_features, 0) AS density FROM (
    {_MATRIX_SIZE.format(counts=DROPLET_COUNTS, assay="droplet", cells="droplets", feature="gene_idx", table="counts")}
    UNION ALL {_MATRIX_SIZE.format(counts=SPOT_COUNTS, assay="spot", cells="spots", feature="feature", table="counts")}
    UNION ALL {_MATRIX_SIZE.format(counts=BEAD_COUNTS, assay="bead", cells="beads", feature="feature", table="counts")}
    UNION ALL
    {_MATRIX_SIZE.format(counts=ATLAS_COUNTS, assay="atlas", cells="atlas_cells", feature="feature", table="atlas")}
)"""

MATRIX_PREVIEW = f"""
WITH {DROPLET_COUNTS},
first_genes AS (SELECT *, row_number() OVER (ORDER BY gene_idx)::INT AS gene_pos FROM genes QUALIFY gene_pos <= 3),
first_cells AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY cell_id)::INT AS cell_pos FROM droplets
    QUALIFY cell_pos <= 10
)
SELECT sample_id, gene_pos, cell_pos, symbol, barcode, coalesce(umis, 0) AS umis
FROM (FROM first_cells, first_genes) LEFT JOIN counts USING (cell_id, gene_idx)"""

UNIQUE_GENE_NAMES = """
WITH stems AS (
    SELECT gene_idx, symbol, replace(symbol, '_', '-') AS stem,
           row_number() OVER (PARTITION BY replace(symbol, '_', '-') ORDER BY gene_idx) - 1 AS repeat
    FROM genes
),
suffixed AS (
    SELECT stem, unnest(range(1, 1 + (SELECT count(*) FROM stems other WHERE starts_with(other.stem, own.stem)))) AS n
    FROM stems own WHERE repeat = 1
),
free AS (
    SELECT stem, stem || '.' || n AS name, row_number() OVER (PARTITION BY stem ORDER BY n) AS repeat
    FROM suffixed WHERE stem || '.' || n NOT IN (SELECT stem FROM stems)
)
SELECT gene_idx, coalesce(name, stem) AS feature, feature <> symbol AS renamed, starts_with(feature, 'MT-') AS is_mito
FROM stems LEFT JOIN free USING (stem, repeat)"""

NAMED_GATES = """
SELECT cell_id, gate, if(gate IS NULL, NULL, dense_rank() OVER (ORDER BY gate NULLS LAST) - 1)::INT AS level_idx,
       coalesce(['Naive CD4 T', 'CD14+ Mono', 'Memory CD4 T', 'B', 'CD8 T', 'FCGR3A+ Mono', 'NK', 'DC', 'Platelet']
                [level_idx + 1], gate::VARCHAR) AS ident
FROM droplets"""

ANNOTATED_CELLS = """
WITH latest AS (
    SELECT * FROM cell_notes
    QUALIFY row_number() OVER (PARTITION BY cell_id, field_name ORDER BY noted_at DESC NULLS LAST, note_id DESC) = 1
)
SELECT cell_id, sample_id, max(field_value) FILTER (field_name = 'review') AS review,
       max(field_value) FILTER (field_name = 'hashtag') AS hashtag,
       max(field_value) FILTER (field_name = 'comment') AS comment
FROM droplets LEFT JOIN latest USING (cell_id) GROUP BY ALL"""

MARKER_VALUES = f"""
WITH {DROPLET_COUNTS},
chosen AS (
    SELECT symbol, min(gene_idx) AS gene_idx FROM genes
    WHERE symbol IN ('QOVA1', 'ZELK2B', 'VURN3', 'XAPH4', 'JOLM1A', 'KYRB3', 'QIZ', 'WEXP7', 'ZUND8A') GROUP BY ALL
)
SELECT cell_id, symbol AS name, coalesce(umis, 0) AS raw_value, coalesce(value, 0) AS value
FROM (FROM droplets, chosen) LEFT JOIN normalized USING (cell_id, gene_idx)
UNION ALL SELECT cell_id, 'gate', gate, gate FROM droplets"""

GATE_SUBSET = f"""
WITH {DROPLET_COUNTS}
SELECT cell_id, gate, barcode, count(umis) AS n_entries, coalesce(sum(umis), 0)::BIGINT AS n_count,
       (SELECT count(DISTINCT note_id) FROM cell_notes WHERE cell_notes.cell_id = droplets.cell_id) AS n_notes
FROM droplets LEFT JOIN counts USING (cell_id) WHERE gate IN (1, 2, 3, 4, 6, 7) GROUP BY cell_id, gate, barcode"""

MERGED_SPOTS = f"""
WITH {SPOT_COUNTS}
SELECT slice_id, barcode, dense_rank() OVER (ORDER BY slice_id)::INT AS slice_pos,
       barcode || '_' || slice_pos AS cell_name,
       row_number() OVER (ORDER BY slice_id, barcode) - 1 AS merged_id, slice_name AS orig_ident, x, y, n_count,
       n_feature
FROM totals LEFT JOIN slices USING (slice_id)"""

UPSERTED_COUNTS = """
WITH runs AS (
    SELECT *, coalesce(sequenced_at > min(sequenced_at) OVER (PARTITION BY cell_id), false) AS topup
    FROM droplet_counts SEMI JOIN droplets USING (cell_id) SEMI JOIN genes USING (gene_idx) WHERE umis > 0
),
merged AS (
    SELECT cell_id, gene_idx, sum(umis)::BIGINT AS umis,
           CASE WHEN bool_and(topup) THEN 'inserted' WHEN bool_or(topup) THEN 'updated' ELSE 'kept' END AS outcome
    FROM runs GROUP BY ALL
)
SELECT cell_id, gene_idx, umis, ln(1 + 10000 * (umis / sum(umis) OVER (PARTITION BY cell_id))) AS value, outcome
FROM merged"""
