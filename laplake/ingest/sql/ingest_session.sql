-- uses: requested_weekends, addressable_sessions, dataset_sizes
SELECT session_ref, series_id, session_id,
       coalesce(max(size) FILTER (dataset = 'drivers'), 0) AS drivers_rows,
       coalesce(max(size) FILTER (dataset = 'laps'), 0) AS laps_rows,
       coalesce(max(size) FILTER (dataset = 'weather'), 0) AS weather_rows,
       coalesce(max(size) FILTER (dataset = 'race_control'), 0) AS race_control_rows,
       coalesce(max(size) FILTER (dataset = 'results'), 0) AS results_rows,
       coalesce(max(size) FILTER (dataset = 'status'), 0) AS status_rows,
       coalesce(max(size) FILTER (dataset = 'telemetry'), 0) AS telemetry_rows,
       coalesce(max(size) FILTER (dataset = 'positions'), 0) AS positions_rows
FROM requested_weekends
JOIN addressable_sessions USING (series_id, year, round_number)
LEFT JOIN dataset_sizes USING (session_ref)
WHERE session_type = 'R' AND is_loaded
GROUP BY session_ref, series_id, session_id
