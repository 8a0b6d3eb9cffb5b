-- uses: feed_rows, addressable_sessions
SELECT session_ref, dataset, series_id, session_id || '_' || dataset || '.parquet' AS artifact,
       count(DISTINCT (feed, seq)) AS late_rows, max(received_at) AS last_received
FROM feed_rows
JOIN addressable_sessions USING (session_ref)
JOIN (VALUES ('laps', 'src_laps'), ('weather', 'src_weather'), ('results', 'src_results'),
             ('race_control', 'src_race_control'), ('status', 'src_status'),
             ('telemetry', 'src_car_data'), ('telemetry', 'src_laps'),
             ('positions', 'src_pos_data'), ('positions', 'src_laps')) d(dataset, feed) USING (feed)
WHERE is_loaded AND received_at > closed_at
GROUP BY ALL
