-- uses: speed_samples, current_laps
SELECT s.*, l.lap_number, l.lap_time, l.lap_start, l.lap_end
FROM speed_samples s JOIN current_laps l USING (session_ref, driver_number)
WHERE l.lap_start <= s.ts AND s.ts < l.lap_end
