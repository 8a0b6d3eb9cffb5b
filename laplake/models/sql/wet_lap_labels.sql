-- uses: lap_telemetry_summary, lap_weather
SELECT session_ref, driver_number, lap_number, rainfall
FROM lap_telemetry_summary
JOIN lap_weather USING (session_ref, driver_number, lap_number)
JOIN src_sessions USING (session_ref)
WHERE sample_count >= 10 AND round_number % 2 = 0
