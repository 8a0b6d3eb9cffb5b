-- uses: current_laps
SELECT *, best_sector1 + best_sector2 + best_sector3 AS ideal_lap,
       best_lap - ideal_lap AS unused_time,
       min(best_sector1) OVER s + min(best_sector2) OVER s + min(best_sector3) OVER s
           AS session_ideal
FROM (
    SELECT session_ref, driver_number,
           min(sector1_time) FILTER (sector1_time > 0) AS best_sector1,
           min(sector2_time) FILTER (sector2_time > 0) AS best_sector2,
           min(sector3_time) FILTER (sector3_time > 0) AS best_sector3,
           min(lap_time) FILTER (lap_time > 0) AS best_lap
    FROM current_laps GROUP BY ALL
)
WINDOW s AS (PARTITION BY session_ref)
