-- uses: position_fixes, current_laps
SELECT f.*, l.lap_number, l.lap_time
FROM position_fixes f JOIN current_laps l USING (session_ref, driver_number)
WHERE l.lap_start <= f.ts AND f.ts < l.lap_end
