-- uses: ready_sessions, feed_rows
SELECT session_ref, driver_number, dataset,
       CASE WHEN laps IS NULL THEN 'no_laps' WHEN backwards THEN 'invalid_lap'
            WHEN samples IS NULL THEN 'no_samples' END AS reason,
       coalesce(samples, 0) AS lost_samples
FROM (FROM src_entrants,
           (VALUES ('telemetry', 'src_car_data'), ('positions', 'src_pos_data')) d(dataset, feed))
JOIN ready_sessions USING (session_ref)
LEFT JOIN (
    SELECT session_ref, driver_number, count(*) AS laps, bool_or(lap_end < lap_start) AS backwards
    FROM src_laps GROUP BY ALL
) USING (session_ref, driver_number)
LEFT JOIN (
    SELECT session_ref, driver_number, feed, count(*) AS samples FROM feed_rows GROUP BY ALL
) USING (session_ref, driver_number, feed)
WHERE reason IS NOT NULL
