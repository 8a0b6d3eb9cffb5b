-- uses: official_results
SELECT series_id, year, round_number, session_ref, driver_id, min(finish_position) AS place
FROM official_results
WHERE session_type = 'R' AND driver_id IS NOT NULL AND finish_position IS NOT NULL
GROUP BY ALL
