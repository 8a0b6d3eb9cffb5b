SELECT session_ref, driver_number,
       time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(back) AS window_start,
       count(*) AS sample_count, avg(speed) AS mean_speed, max(speed) AS top_speed
FROM (SELECT DISTINCT * FROM src_car_data), unnest([0, 10, 20]) offsets(back)
WHERE received_at <= ts + INTERVAL 60 SECOND AND speed BETWEEN 0 AND 400
GROUP BY ALL
