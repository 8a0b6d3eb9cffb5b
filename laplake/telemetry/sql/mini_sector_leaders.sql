-- uses: fastest_lap_delta, current_laps
WITH sectors AS (
    SELECT session_ref, driver_number, mark AS mini_sector, lap_time,
           elapsed - lag(elapsed, 1, 0) OVER car AS seconds
    FROM fastest_lap_delta JOIN current_laps USING (session_ref, driver_number, lap_number)
    WINDOW car AS (PARTITION BY session_ref, driver_number ORDER BY mark)
)
SELECT session_ref, mini_sector, driver_number, seconds,
       avg(seconds) OVER sector - seconds AS lead_over_mean
FROM sectors
WINDOW sector AS (PARTITION BY session_ref, mini_sector)
QUALIFY row_number() OVER (sector ORDER BY round(seconds, 6), lap_time, driver_number) = 1
