-- uses: current_laps
WITH measured AS (
    SELECT l.session_ref, l.driver_number, l.lap_number, l.lap_time, p.lap_number AS previous,
           epoch_us(l.lap_end) - epoch_us(l.lap_start) AS span,
           epoch_us(l.lap_start) - epoch_us(p.lap_end) AS pause
    FROM current_laps l
    LEFT JOIN current_laps p ON p.session_ref = l.session_ref
     AND p.driver_number = l.driver_number AND p.lap_number = l.lap_number - 1
)
SELECT session_ref, driver_number, lap_number, problem, amount
FROM measured, LATERAL (VALUES
    ('missing_bound', span IS NULL, NULL),
    ('missing_previous', lap_number > 1 AND previous IS NULL, NULL),
    ('backwards', span < 0, -span),
    ('time_mismatch', abs(lap_time - span) > 100000, abs(lap_time - span)),
    ('overlap', pause < 0, -pause),
    ('gap', pause > 0, pause)
) checks(problem, applies, amount)
WHERE applies
