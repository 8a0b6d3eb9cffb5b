-- uses: current_results, current_laps
WITH pair_laps AS (
    SELECT DISTINCT session_ref, a.driver_number AS number_a, b.driver_number AS number_b,
           l.lap_number, team_name
    FROM current_results a
    JOIN current_results b USING (session_ref, team_name)
    JOIN current_laps l USING (session_ref)
    WHERE number_a < number_b AND l.driver_number IN (number_a, number_b)
)
SELECT p.*, a.lap_time AS lap_time_a, b.lap_time AS lap_time_b,
       a.lap_time - b.lap_time AS difference,
       coalesce(sum(a.lap_time - b.lap_time) OVER (
           PARTITION BY p.session_ref, number_a, number_b ORDER BY p.lap_number), 0)::BIGINT
           AS running_difference
FROM pair_laps p
LEFT JOIN current_laps a
  ON a.session_ref = p.session_ref AND a.driver_number = number_a AND a.lap_number = p.lap_number
LEFT JOIN current_laps b
  ON b.session_ref = p.session_ref AND b.driver_number = number_b AND b.lap_number = p.lap_number
