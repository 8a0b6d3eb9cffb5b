-- uses: latest_samples, position_fixes
WITH bracketed AS (
    SELECT s.session_ref, s.driver_number, s.ts, s.speed,
           b.x AS x0, b.y AS y0, a.x AS x1, a.y AS y1,
           epoch_us(a.ts) - epoch_us(b.ts) AS span,
           CASE WHEN span = 0 THEN 0
                WHEN span <= 5000000 THEN (epoch_us(s.ts) - epoch_us(b.ts)) / span END AS part
    FROM latest_samples s
    ASOF LEFT JOIN position_fixes b
      ON b.session_ref = s.session_ref AND b.driver_number = s.driver_number AND s.ts >= b.ts
    ASOF LEFT JOIN position_fixes a
      ON a.session_ref = s.session_ref AND a.driver_number = s.driver_number AND s.ts <= a.ts
)
SELECT session_ref, driver_number, ts, speed,
       x0 + (x1 - x0) * part AS x, y0 + (y1 - y0) * part AS y,
       CASE WHEN span = 0 THEN 'exact' WHEN span <= 5000000 THEN 'interpolated' ELSE 'none' END
           AS method
FROM bracketed
