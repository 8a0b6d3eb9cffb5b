-- uses: feed_rows, session_telemetry, session_positions
SELECT session_ref, dataset, count(*) AS size
FROM (
    SELECT session_ref, 'drivers' AS dataset FROM src_entrants
    UNION ALL SELECT session_ref, feed[5:] FROM feed_rows WHERE feed NOT LIKE '%_data'
    UNION ALL SELECT session_ref, 'telemetry' FROM session_telemetry
    UNION ALL SELECT session_ref, 'positions' FROM session_positions
)
GROUP BY ALL
