-- uses: official_results
SELECT series_id, year, team_name, coalesce(sum(points), 0) AS total_points,
       count(DISTINCT driver_id) AS driver_count,
       count(*) FILTER (session_type = 'R' AND finish_position = 1) AS wins,
       count(*) FILTER (session_type = 'R' AND finish_position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (session_type = 'R' AND finish_status = 'Retired') AS retirements,
       avg(grid_position - finish_position) FILTER (session_type = 'R') AS mean_places_gained,
       (rank() OVER (PARTITION BY series_id, year ORDER BY total_points DESC, wins DESC))::INT
           AS standing
FROM official_results
WHERE session_type IN ('R', 'S') AND team_name IS NOT NULL
GROUP BY series_id, year, team_name
