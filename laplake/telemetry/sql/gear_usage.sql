-- uses: latest_samples
WITH steps AS (
    SELECT *, epoch_us(lead(ts) OVER car) - epoch_us(ts) AS micros,
           lead(gear) OVER car BETWEEN gear + 1 AND 8 AS shifts_up
    FROM latest_samples
    WINDOW car AS (PARTITION BY session_ref, driver_number ORDER BY ts)
)
SELECT session_ref, driver_number, gear, sum(micros)::BIGINT AS time_in_gear,
       sum(micros) / sum(sum(micros)) OVER (PARTITION BY session_ref, driver_number) AS time_share,
       count(*) FILTER (shifts_up) AS upshifts,
       avg(rpm) FILTER (shifts_up AND rpm BETWEEN 0 AND 20000) AS mean_upshift_rpm
FROM steps
WHERE micros <= 3000000 AND gear BETWEEN 0 AND 8
GROUP BY session_ref, driver_number, gear
