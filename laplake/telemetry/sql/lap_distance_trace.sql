-- uses: lap_steps
SELECT session_ref, driver_number, lap_number, ts, speed,
       sum(speed / 3.6 * micros / 1e6) OVER (lap ORDER BY ts) AS distance,
       distance / nullif(sum(speed / 3.6 * micros / 1e6) OVER lap, 0) AS relative_distance,
       gained / 3.6 / (micros / 1e6) AS acceleration
FROM lap_steps
WINDOW lap AS (PARTITION BY session_ref, driver_number, lap_number)
