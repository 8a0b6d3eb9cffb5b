-- uses: official_results
WITH cars AS (
    SELECT *, coalesce(finish_position::DOUBLE, 'infinity') AS place
    FROM official_results WHERE session_type IN ('Q', 'R')
)
SELECT a.series_id, a.year, a.session_type, team_name, a.driver_id AS driver_a,
       b.driver_id AS driver_b, count(*) FILTER (a.place < b.place) AS wins_a,
       count(*) FILTER (a.place > b.place) AS wins_b,
       count(*) FILTER (a.place = b.place) AS undecided
FROM cars a JOIN cars b USING (session_ref, team_name)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
