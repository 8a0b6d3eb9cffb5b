-- uses: feed_rows
SELECT feed, session_ref, count(*) AS row_count, count(*) - count(DISTINCT seq) AS repeated_rows,
       count(DISTINCT seq) FILTER (received_at > closed_at) AS late_rows,
       CASE WHEN feed NOT IN ('src_weather', 'src_race_control', 'src_status')
            THEN count(DISTINCT seq) FILTER (driver_order IS NULL) END AS unlisted_rows,
       count(series_id) > 0 AS in_catalogue
FROM feed_rows
LEFT JOIN src_sessions USING (session_ref)
LEFT JOIN src_entrants USING (session_ref, driver_number)
GROUP BY feed, session_ref
