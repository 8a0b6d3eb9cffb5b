SELECT DISTINCT * FROM src_car_data
