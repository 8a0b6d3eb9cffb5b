-- uses: current_laps
WITH flags AS (
    FROM src_race_control WHERE sector IS NOT NULL AND flag IN ('YELLOW', 'DOUBLE YELLOW', 'CLEAR')
), stretches AS (
    SELECT session_ref, ts AS since, lead(ts) OVER (PARTITION BY session_ref ORDER BY ts) AS till
    FROM (SELECT DISTINCT session_ref, ts FROM flags)
), yellow AS (
    SELECT DISTINCT session_ref, since, till
    FROM stretches JOIN flags USING (session_ref)
    WHERE ts <= since
    GROUP BY session_ref, since, till, sector
    HAVING last(flag ORDER BY ts, seq) <> 'CLEAR'
)
SELECT session_ref, driver_number, lap_number, lap_time,
       coalesce(sum(greatest(0, epoch_us(least(till, lap_end))
                                - epoch_us(greatest(since, lap_start))))
                FILTER (since IS NOT NULL), 0)::BIGINT AS yellow_time
FROM current_laps LEFT JOIN yellow USING (session_ref)
WHERE lap_start < lap_end
GROUP BY ALL
