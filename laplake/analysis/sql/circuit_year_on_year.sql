-- uses: current_laps
SELECT series_id, circuit, year, min(lap_time) AS best_time, count(*) AS lap_count,
       lag(year) OVER years AS previous_year, best_time - lag(best_time) OVER years AS time_change
FROM current_laps JOIN src_sessions USING (session_ref)
WHERE lap_time > 0 AND session_type = 'Q' AND circuit IS NOT NULL
GROUP BY series_id, circuit, year
WINDOW years AS (PARTITION BY series_id, circuit ORDER BY year)
