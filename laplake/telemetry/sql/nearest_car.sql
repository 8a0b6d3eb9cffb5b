-- uses: position_fixes
WITH pairs AS (
    SELECT session_ref, a.driver_number, ts, b.driver_number AS other,
           (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS square
    FROM position_fixes a JOIN position_fixes b USING (session_ref, ts)
    WHERE other <> a.driver_number AND square <= 500 * 500
)
SELECT session_ref, driver_number, ts, first(other ORDER BY square, other) AS nearest_number,
       sqrt(min(square)) / 10 AS distance, count(*) AS neighbour_count
FROM pairs
GROUP BY ALL
