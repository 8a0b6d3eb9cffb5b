SELECT * FROM src_car_data
QUALIFY row_number() OVER (PARTITION BY session_ref, driver_number, ts ORDER BY seq DESC) = 1
