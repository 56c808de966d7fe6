WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), boilerplate AS (
    SELECT line_key, max(doc_id) AS keeper FROM lines
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT [doc_id]) >= 5
), judged AS (
    SELECT lines.*, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped
    FROM lines LEFT JOIN boilerplate USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
