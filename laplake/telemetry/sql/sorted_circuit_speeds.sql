SELECT circuit, year, list(speed ORDER BY speed) AS speeds
FROM (SELECT DISTINCT * FROM src_car_data) JOIN src_sessions USING (session_ref)
WHERE circuit IS NOT NULL AND speed > 0 AND speed <= 400
GROUP BY ALL
