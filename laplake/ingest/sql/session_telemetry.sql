-- uses: lap_car_samples, usable_cars, ready_sessions
SELECT session_ref, driver_number, lap_number,
       row_number() OVER (PARTITION BY session_ref, driver_number, lap_number ORDER BY seq) - 1
           AS row_index,
       ts, speed, rpm, gear, throttle, brake, drs, s.* EXCLUDE (session_ref)
FROM lap_car_samples
JOIN usable_cars USING (session_ref, driver_number)
JOIN ready_sessions s USING (session_ref)
