-- uses: speed_samples
WITH marked AS (
    SELECT *, (brake AND speed > 0) IS TRUE AS braking,
           (lag(brake AND speed > 0) OVER car AND ts <= lag(ts) OVER car + INTERVAL 3 SECOND)
               IS NOT TRUE AS opens
    FROM speed_samples
    WINDOW car AS (PARTITION BY session_ref, driver_number ORDER BY ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY session_ref, driver_number ORDER BY ts) AS number
    FROM marked WHERE braking
)
SELECT session_ref, driver_number, min(ts) AS zone_start, max(ts) AS zone_end,
       count(*) AS sample_count, arg_min(speed, ts) AS entry_speed, min(speed) AS min_speed
FROM numbered
GROUP BY session_ref, driver_number, number
