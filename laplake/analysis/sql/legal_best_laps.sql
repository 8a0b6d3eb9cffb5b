-- uses: folded_messages, current_laps
WITH rulings AS (
    SELECT session_ref, part.car AS driver_number, try_cast(part.lap AS INT) AS lap_number,
           last(part.verdict ORDER BY ts, seq) = 'DELETED' AS deleted
    FROM (
        SELECT *, regexp_extract(ltrim(body, ' '),
                                 '^CAR ([0-9]+) \([A-Z]{3}\) LAP ([0-9]{1,6}) (DELETED|REINSTATED)',
                                 ['car', 'lap', 'verdict']) AS part
        FROM folded_messages
    )
    GROUP BY ALL
)
SELECT session_ref, driver_number, count(*) FILTER (deleted) AS deleted_laps,
       min(lap_time) AS best_time, min(lap_time) FILTER (deleted IS NOT TRUE) AS legal_time,
       first(lap_number ORDER BY lap_time, lap_number) FILTER (deleted IS NOT TRUE) AS legal_lap
FROM current_laps LEFT JOIN rulings USING (session_ref, driver_number, lap_number)
WHERE lap_time > 0
GROUP BY ALL
