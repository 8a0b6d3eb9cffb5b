-- DuckDB counts edits in bytes, so the characters of each pair of names are mapped to ASCII first.
WITH candidates AS (
    SELECT r.request_id, e.round_number, e.event_name,
           regexp_extract_all(lower(trim(r.event_name, ' ')), '(?s).') AS asked,
           regexp_extract_all(lower(trim(e.event_name, ' ')), '(?s).') AS listed,
           list_distinct(asked || listed) AS alphabet
    FROM race_requests r JOIN src_schedule e ON e.series_id = r.series_id AND e.season = r.year
    WHERE e.round_number > 0 AND e.event_name IS NOT NULL AND r.event_name IS NOT NULL
), closest AS (
    SELECT request_id, round_number, event_name AS matched_name,
           levenshtein(
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN asked], ''), ''),
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN listed], ''), '')
           )::INT AS edit_distance
    FROM candidates
    WHERE edit_distance <= 3
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY edit_distance, round_number, event_name) = 1
)
SELECT request_id, c.round_number, matched_name, edit_distance
FROM race_requests LEFT JOIN closest c USING (request_id)
WHERE kind = 'compare'
