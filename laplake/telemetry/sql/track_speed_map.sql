-- uses: speed_samples, position_fixes
SELECT circuit, floor(x / 200)::BIGINT AS cell_x, floor(y / 200)::BIGINT AS cell_y,
       count(*) AS fix_count, avg(speed) AS mean_speed, max(speed) AS top_speed,
       avg((brake IS TRUE)::INT) AS brake_share
FROM position_fixes f
ASOF JOIN speed_samples s
  ON s.session_ref = f.session_ref AND s.driver_number = f.driver_number AND f.ts >= s.ts
JOIN src_sessions c ON c.session_ref = f.session_ref
WHERE circuit IS NOT NULL AND epoch_us(f.ts) - epoch_us(s.ts) <= 2000000
GROUP BY ALL
