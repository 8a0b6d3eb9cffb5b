-- uses: race_finishers
WITH RECURSIVE pairs AS (
    SELECT a.driver_id, b.driver_id AS opponent, a.place < b.place AS won
    FROM race_finishers a JOIN race_finishers b USING (session_ref)
    WHERE a.place <> b.place
), steps AS (
    SELECT 0 AS step, driver_id, count(*) AS duels, count(*) FILTER (won) AS wins,
           1::DOUBLE AS strength
    FROM pairs GROUP BY driver_id
    UNION ALL
    SELECT s.step + 1, s.driver_id, s.duels, s.wins,
           (s.wins + 1) / (2 / (s.strength + 1) + sum(1 / (s.strength + o.strength)))
    FROM steps s JOIN pairs p ON p.driver_id = s.driver_id JOIN steps o ON o.driver_id = p.opponent
    WHERE s.step < 20
    GROUP BY s.step, s.driver_id, s.duels, s.wins, s.strength
)
SELECT driver_id, duels, wins, strength FROM steps WHERE step = 20
