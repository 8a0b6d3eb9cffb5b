-- uses: lap_steps
WITH best AS (
    SELECT session_ref, driver_number, first(lap_number ORDER BY lap_time, lap_number) AS lap_number
    FROM lap_steps WHERE lap_time > 0 AND speed > 0 GROUP BY ALL
), travelled AS (
    SELECT *, sum(speed * micros) OVER (car ORDER BY ts) AS travel,
           sum(speed * micros) OVER car AS whole
    FROM lap_steps JOIN best USING (session_ref, driver_number, lap_number)
    WINDOW car AS (PARTITION BY session_ref, driver_number)
), splits AS (
    SELECT session_ref, driver_number, mark::INT AS mark, lap_number, lap_time,
           first(CASE WHEN whole = 0 THEN 0
                      ELSE epoch_us(ts) - epoch_us(lap_start) - (travel - whole * mark / 20) / speed
                 END ORDER BY ts) / 1e6 AS elapsed
    FROM travelled, range(1, 21) marks(mark)
    WHERE travel * 20 >= whole * mark
    GROUP BY ALL
)
SELECT * EXCLUDE (lap_time),
       elapsed - first(elapsed) OVER (
           PARTITION BY session_ref, mark ORDER BY lap_time, driver_number) AS delta
FROM splits
