-- uses: session_laps, session_telemetry
SELECT series_id,
       printf('%04d%02d%s_%s.parquet', year, round_number, session_type, dataset) AS artifact,
       count(*) AS row_count, count(DISTINCT driver_number) AS driver_count
FROM (
    SELECT *, 'laps' AS dataset FROM session_laps
    UNION ALL BY NAME SELECT *, 'telemetry' AS dataset FROM session_telemetry
)
GROUP BY ALL
