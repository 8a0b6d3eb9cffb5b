-- uses: current_laps
WITH marked AS (
    SELECT *, row_number() OVER car = 1 OR pit_out IS NOT NULL OR lag(pit_in) OVER car IS NOT NULL
              AS begins
    FROM current_laps
    WINDOW car AS (PARTITION BY session_ref, driver_number ORDER BY lap_number)
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (
               PARTITION BY session_ref, driver_number ORDER BY lap_number))::INT AS stint_number
    FROM marked
)
SELECT session_ref, driver_number, stint_number, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(*) AS lap_count,
       first(compound ORDER BY lap_number) FILTER (compound <> 'UNKNOWN') AS compound,
       avg(lap_time) FILTER (lap_time > 0 AND pit_in IS NULL AND pit_out IS NULL) AS mean_time
FROM numbered
GROUP BY ALL
