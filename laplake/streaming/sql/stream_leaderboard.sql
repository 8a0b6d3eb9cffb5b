-- uses: current_laps
SELECT session_ref, driver_number, count(*) AS lap_count, max(lap_number) AS last_lap,
       last(lap_time ORDER BY lap_number) AS last_time,
       min(lap_time) FILTER (lap_time > 0) AS best_time,
       CASE WHEN best_time IS NOT NULL
            THEN rank() OVER (PARTITION BY session_ref ORDER BY best_time NULLS LAST) END::INT
           AS board_position
FROM current_laps
GROUP BY session_ref, driver_number
