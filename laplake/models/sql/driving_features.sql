-- uses: speed_samples
SELECT session_ref, driver_number, avg(throttle) AS mean_throttle, avg(brake::INT) AS brake_share,
       avg(rpm) AS mean_rpm, avg(speed / gear) AS speed_per_gear
FROM speed_samples
WHERE speed > 0 AND gear BETWEEN 1 AND 8 AND rpm BETWEEN 0 AND 20000
  AND throttle BETWEEN 0 AND 100 AND brake IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 30
