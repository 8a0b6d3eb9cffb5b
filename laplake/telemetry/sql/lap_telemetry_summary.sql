-- uses: lap_samples
SELECT session_ref, driver_number, lap_number, count(*) AS sample_count, max(speed) AS top_speed,
       avg(speed) AS mean_speed, avg((throttle >= 100)::INT) AS full_throttle_share,
       avg(brake::INT) AS brake_share, avg((drs >= 10)::INT) AS drs_share,
       count(*) FILTER (gear BETWEEN 0 AND 8 AND gear <> earlier) AS gear_changes
FROM (
    SELECT *, lag(gear) OVER (PARTITION BY session_ref, driver_number, lap_number,
                                           gear BETWEEN 0 AND 8 ORDER BY ts) AS earlier
    FROM lap_samples
)
GROUP BY ALL
