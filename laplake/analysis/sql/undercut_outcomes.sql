-- uses: racing_laps
WITH ahead AS (
    SELECT session_ref, driver_number, lap_number + 1 AS lap_number,
           lag(driver_number) OVER lap AS rival_number,
           epoch_us(lap_end) - epoch_us(lag(lap_end) OVER lap) AS gap_before
    FROM racing_laps
    WHERE session_type = 'R' AND lap_end IS NOT NULL
    WINDOW lap AS (PARTITION BY session_ref, racing_laps.lap_number ORDER BY lap_end, driver_number)
), stops AS (
    SELECT a.*, (SELECT min(r.lap_number) FROM racing_laps r
                 WHERE r.session_ref = a.session_ref AND r.driver_number = a.rival_number
                   AND r.lap_number >= a.lap_number AND r.pit_in IS NOT NULL) AS rival_lap
    FROM ahead a JOIN racing_laps USING (session_ref, driver_number, lap_number)
    WHERE pit_in IS NOT NULL
)
SELECT s.session_ref, s.driver_number, s.lap_number, rival_number, rival_lap, gap_before,
       epoch_us(c.lap_end) - epoch_us(r.lap_end) AS gap_after, gap_after < 0 AS succeeded
FROM stops s
LEFT JOIN racing_laps c ON c.session_ref = s.session_ref AND c.driver_number = s.driver_number
                       AND c.lap_number = rival_lap + 1
LEFT JOIN racing_laps r ON r.session_ref = s.session_ref AND r.driver_number = rival_number
                       AND r.lap_number = rival_lap + 1
WHERE rival_lap - s.lap_number BETWEEN 1 AND 3
