-- uses: speed_samples
WITH grid AS (
    SELECT DISTINCT session_ref, driver_number, date_trunc('second', ts) + to_seconds(n) AS grid_ts
    FROM speed_samples, range(4) offsets(n)
)
SELECT g.*,
       CASE WHEN a.ts = b.ts THEN b.speed
            ELSE b.speed + (a.speed - b.speed) * (epoch_us(grid_ts) - epoch_us(b.ts))
                           / (epoch_us(a.ts) - epoch_us(b.ts)) END AS speed,
       b.gear, b.brake, b.drs
FROM grid g
ASOF JOIN speed_samples b
  ON b.session_ref = g.session_ref AND b.driver_number = g.driver_number AND g.grid_ts >= b.ts
ASOF JOIN speed_samples a
  ON a.session_ref = g.session_ref AND a.driver_number = g.driver_number AND g.grid_ts <= a.ts
WHERE epoch_us(a.ts) - epoch_us(b.ts) <= 3000000
