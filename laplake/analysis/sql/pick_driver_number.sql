SELECT session_ref, e.driver_number AS driver, seq, l.driver_number, lap_number, lap_time
FROM src_laps l JOIN src_entrants e USING (session_ref)
WHERE driver = CASE WHEN regexp_full_match(driver, '[0-9]+') THEN l.driver_number
                    ELSE driver_code END
