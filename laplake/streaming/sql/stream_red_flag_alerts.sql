-- uses: status_periods
SELECT session_ref, driver_number, period_start AS red_since, min(ts) AS first_ts,
       count(*) AS sample_count, max(speed) AS top_speed
FROM (SELECT DISTINCT * FROM src_car_data) JOIN status_periods USING (session_ref)
WHERE status = 'red flagged' AND ts >= period_start AND ts < coalesce(period_end, 'infinity')
  AND speed > 120 AND speed <= 400
GROUP BY ALL
