-- uses: usable_cars
SELECT session_ref, driver_number, lap_number, lap_start, lap_end
FROM src_laps JOIN usable_cars USING (session_ref, driver_number)
