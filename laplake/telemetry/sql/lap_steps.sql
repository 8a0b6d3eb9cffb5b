-- uses: lap_samples
SELECT *, epoch_us(ts) - epoch_us(coalesce(lag(ts) OVER lap, lap_start)) AS micros,
       speed - lag(speed) OVER lap AS gained
FROM lap_samples
WINDOW lap AS (PARTITION BY session_ref, driver_number, lap_number ORDER BY ts)
