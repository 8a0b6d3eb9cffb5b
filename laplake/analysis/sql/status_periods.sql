-- uses: current_laps
WITH changes AS (
    FROM (SELECT DISTINCT * FROM src_status WHERE status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY session_ref ORDER BY ts, seq)
), periods AS (
    SELECT session_ref, (row_number() OVER s)::INT AS period_number, status, ts AS period_start,
           lead(ts) OVER s AS period_end
    FROM changes
    WINDOW s AS (PARTITION BY session_ref ORDER BY ts, seq)
)
SELECT *, epoch_us(period_end) - epoch_us(period_start) AS duration,
       (SELECT count(*) FROM current_laps l WHERE l.session_ref = p.session_ref
        AND lap_end >= period_start AND lap_end < coalesce(period_end, 'infinity')) AS lap_count
FROM periods p
