SELECT DISTINCT * FROM src_car_data WHERE received_at > ts + INTERVAL 60 SECOND
