"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (
        SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM numbered)
), boilerplate AS (
    SELECT key, max(doc_id) AS owner
    FROM (SELECT DISTINCT key, doc_id FROM lines WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5
), judged AS (
    SELECT lines.*, owner IS NOT NULL AND owner IS DISTINCT FROM doc_id AS dropped
    FROM lines LEFT JOIN boilerplate USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
