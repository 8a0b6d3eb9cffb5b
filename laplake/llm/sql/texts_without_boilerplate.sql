WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS is_cut
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
)
SELECT d.doc_id, d.source, count(line) AS n_lines, count(*) FILTER (is_cut) AS n_removed,
       CASE WHEN d.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_cut), '')
       END AS text
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source, d.text
