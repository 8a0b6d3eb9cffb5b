-- uses: lap_car_samples, usable_cars, ready_sessions
SELECT session_ref,
       row_number() OVER (
           PARTITION BY session_ref ORDER BY driver_order, driver_number, ts, lap_number, seq
       ) - 1 AS stored_position,
       driver_number, ts, lap_number, speed
FROM lap_car_samples
JOIN usable_cars USING (session_ref, driver_number)
JOIN ready_sessions USING (session_ref)
