-- uses: speed_samples
SELECT session_ref, driver_number, ts, speed
FROM speed_samples
WINDOW m AS (PARTITION BY session_ref, driver_number, date_trunc('minute', ts))
QUALIFY 1 IN (row_number() OVER (m ORDER BY ts), row_number() OVER (m ORDER BY ts DESC),
              row_number() OVER (m ORDER BY speed, ts),
              row_number() OVER (m ORDER BY speed DESC, ts))
