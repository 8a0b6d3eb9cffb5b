SELECT s.*, l.lap_number
FROM src_car_data s JOIN src_laps l USING (session_ref, driver_number)
WHERE s.ts BETWEEN l.lap_start AND l.lap_end
