WITH volumes AS (
    SELECT *,
           (SELECT count(DISTINCT (driver_number, lap_number)) FROM src_laps f
            WHERE f.session_ref = s.session_ref) AS laps,
           (SELECT count(DISTINCT seq) FROM src_car_data f
            WHERE f.session_ref = s.session_ref) AS car,
           (SELECT count(DISTINCT seq) FROM src_pos_data f
            WHERE f.session_ref = s.session_ref) AS pos
    FROM src_sessions s
)
SELECT CASE grouping(series_id, year, round_number)
            WHEN 0 THEN 'round' WHEN 1 THEN 'year' WHEN 3 THEN 'series' ELSE 'total' END AS grain,
       series_id, year, round_number, count(*) AS session_count,
       count(*) FILTER (is_loaded) AS loaded_count, coalesce(sum(laps), 0)::BIGINT AS lap_count,
       coalesce(sum(car), 0)::BIGINT AS car_samples,
       coalesce(sum(pos), 0)::BIGINT AS position_samples
FROM volumes
GROUP BY ROLLUP (series_id, year, round_number)
