SELECT DISTINCT session_ref, seq, driver_number, ts, speed, rpm, gear, throttle,
       concat_ws(',', CASE WHEN speed NOT BETWEEN 0 AND 400 THEN 'speed' END,
                      CASE WHEN rpm NOT BETWEEN 0 AND 20000 THEN 'rpm' END,
                      CASE WHEN gear NOT BETWEEN 0 AND 8 THEN 'gear' END,
                      CASE WHEN throttle NOT BETWEEN 0 AND 100 THEN 'throttle' END) AS bad_channels
FROM src_car_data
WHERE bad_channels <> ''
