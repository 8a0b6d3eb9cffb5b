-- uses: official_results
WITH scored AS (FROM official_results WHERE session_type IN ('R', 'S') AND driver_id IS NOT NULL)
SELECT series_id, year, t.round_number, driver_id,
       coalesce(sum(points) FILTER (s.round_number = t.round_number), 0) AS round_points,
       coalesce(sum(points), 0) AS total_points,
       count(*) FILTER (session_type = 'R' AND finish_position = 1) AS wins,
       (rank() OVER (PARTITION BY series_id, year, t.round_number
                     ORDER BY total_points DESC, wins DESC))::INT AS standing
FROM (SELECT DISTINCT series_id, year, round_number FROM scored) t
JOIN scored s USING (series_id, year)
WHERE s.round_number <= t.round_number
GROUP BY series_id, year, t.round_number, driver_id
