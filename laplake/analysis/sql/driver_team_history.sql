-- uses: official_results
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, driver_id
                                 ORDER BY year, round_number, session_ref, driver_number) AS turn
    FROM official_results
    WHERE session_type = 'R' AND driver_id IS NOT NULL AND team_name IS NOT NULL
), islands AS (
    SELECT *, turn - row_number() OVER (PARTITION BY series_id, driver_id, team_name ORDER BY turn)
              AS island
    FROM numbered
)
SELECT series_id, driver_id, (row_number() OVER career)::INT AS spell_number, team_name,
       arg_min(year, turn) AS first_year, arg_min(round_number, turn) AS first_round,
       arg_max(year, turn) AS last_year, arg_max(round_number, turn) AS last_round,
       count(*) AS race_count, lead(team_name) OVER career IS NULL AS is_latest
FROM islands
GROUP BY series_id, driver_id, team_name, island
WINDOW career AS (PARTITION BY series_id, driver_id ORDER BY min(turn))
