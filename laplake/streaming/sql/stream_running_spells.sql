WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY session_ref, driver_number ORDER BY ts)
                   + INTERVAL 5 SECOND AS opens
    FROM (SELECT DISTINCT * FROM src_car_data WHERE speed > 0 AND speed <= 400)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_ref, driver_number ORDER BY ts)
              AS number
    FROM marked
)
SELECT session_ref, driver_number, min(ts) AS spell_start, max(ts) AS spell_end,
       count(*) AS sample_count, max(speed) AS top_speed
FROM numbered
GROUP BY session_ref, driver_number, number
