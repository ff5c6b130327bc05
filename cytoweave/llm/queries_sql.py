"""DuckDB SQL equivalents of queries in `cytoweave.llm.queries`."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

URL_VERDICTS_SQL = """
WITH rules(verdict, domain, folder) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parsed AS (
    SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path
    FROM (SELECT *, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path'])) FROM pages)
)
SELECT page_id, host, path, domain || folder AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
