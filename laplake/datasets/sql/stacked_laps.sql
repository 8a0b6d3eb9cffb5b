-- uses: lap_car_samples, usable_cars
SELECT session_ref, driver_number, count(DISTINCT lap_number) AS lap_count, count(*) AS row_count,
       count(DISTINCT seq) AS sample_count
FROM lap_car_samples JOIN usable_cars USING (session_ref, driver_number)
GROUP BY ALL
