-- uses: lap_fixes
WITH fastest AS (
    SELECT session_ref, driver_number, lap_number
    FROM lap_fixes
    WHERE lap_time > 0
    GROUP BY session_ref, driver_number, lap_number, lap_time
    HAVING count(*) >= 10
    QUALIFY row_number() OVER (
        PARTITION BY session_ref ORDER BY lap_time, driver_number, lap_number) = 1
), segments AS (
    SELECT *, coalesce(lead(x) OVER lap, first(x) OVER lap) - x AS dx,
           coalesce(lead(y) OVER lap, first(y) OVER lap) - y AS dy
    FROM lap_fixes JOIN fastest USING (session_ref, driver_number, lap_number)
    WINDOW lap AS (PARTITION BY session_ref ORDER BY ts)
), gaps AS (
    SELECT session_ref, f.driver_number, f.lap_number, f.ts, f.x - s.x AS px, f.y - s.y AS py,
           least(1, greatest(0, coalesce((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0)))
               AS along,
           sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2) / 10 AS metres
    FROM lap_fixes f JOIN segments s USING (session_ref)
    WHERE f.driver_number <> s.driver_number OR f.lap_number <> s.lap_number
)
SELECT session_ref, driver_number, lap_number, count(*) AS fix_count, avg(gap) AS mean_deviation,
       max(gap) AS max_deviation
FROM (SELECT session_ref, driver_number, lap_number, ts, min(metres) AS gap FROM gaps GROUP BY ALL)
GROUP BY ALL
