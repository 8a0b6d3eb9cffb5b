SELECT 'src_laps' AS feed, session_ref, seq, received_at, driver_number FROM src_laps
UNION ALL SELECT 'src_car_data', session_ref, seq, received_at, driver_number FROM src_car_data
UNION ALL SELECT 'src_pos_data', session_ref, seq, received_at, driver_number FROM src_pos_data
UNION ALL SELECT 'src_results', session_ref, seq, received_at, driver_number FROM src_results
UNION ALL SELECT 'src_weather', session_ref, seq, received_at, NULL FROM src_weather
UNION ALL SELECT 'src_race_control', session_ref, seq, received_at, NULL FROM src_race_control
UNION ALL SELECT 'src_status', session_ref, seq, received_at, NULL FROM src_status
