-- uses: session_telemetry, session_positions
SELECT session_ref, dataset, count(DISTINCT driver_number) AS driver_count, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT session_ref, 'telemetry' AS dataset, driver_number, ts FROM session_telemetry
    UNION ALL SELECT session_ref, 'positions', driver_number, ts FROM session_positions
)
GROUP BY ALL
