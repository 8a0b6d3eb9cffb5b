-- uses: racing_laps
WITH steps AS (
    SELECT l.*, p.lap_end AS previous_end
    FROM racing_laps l JOIN racing_laps p USING (session_ref, driver_number)
    WHERE p.lap_number = l.lap_number - 1
)
SELECT session_ref, lap_number, a.driver_number AS passing_number, b.driver_number AS passed_number,
       coalesce(a.pit_in, a.pit_out, b.pit_in, b.pit_out) IS NOT NULL AS in_pits
FROM steps a JOIN steps b USING (session_ref, lap_number)
WHERE a.previous_end > b.previous_end AND a.lap_end < b.lap_end
