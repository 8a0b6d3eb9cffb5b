-- uses: racing_laps
SELECT session_ref, driver_number, lap_number, lap_time,
       lag(lap_time) OVER (PARTITION BY session_ref, driver_number ORDER BY lap_number)
           AS previous_time
FROM racing_laps
WHERE lap_time > 0 AND round_number % 2 = 0
QUALIFY previous_time IS NOT NULL
