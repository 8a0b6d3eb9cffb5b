-- uses: racing_laps
WITH placed AS (
    SELECT session_ref, driver_number, lap_number, (row_number() OVER lap)::INT AS running_position,
           epoch_us(lap_end) - epoch_us(first(lap_end) OVER lap) AS gap_to_leader,
           epoch_us(lap_end) - epoch_us(lag(lap_end) OVER lap) AS gap_to_ahead
    FROM racing_laps
    WHERE lap_end IS NOT NULL
    WINDOW lap AS (PARTITION BY session_ref, lap_number ORDER BY lap_end, driver_number)
)
SELECT l.*, p.running_position - l.running_position AS places_gained
FROM placed l
LEFT JOIN placed p ON p.session_ref = l.session_ref AND p.driver_number = l.driver_number
                  AND p.lap_number = l.lap_number - 1
