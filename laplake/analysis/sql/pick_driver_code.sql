-- uses: transpose_drivers
SELECT session_ref, driver, seq, driver_number, lap_number, lap_time
FROM src_laps
JOIN (SELECT DISTINCT session_ref, driver_code AS driver FROM transpose_drivers) USING (session_ref)
WHERE driver = CASE WHEN regexp_full_match(driver, '[0-9]+') THEN driver_number ELSE driver_code END
