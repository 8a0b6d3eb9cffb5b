-- uses: lap_samples
SELECT circuit, session_ref, driver_number, lap_number, list(mean_speed ORDER BY part) AS profile
FROM (
    SELECT session_ref, driver_number, lap_number, avg(speed) AS mean_speed,
           (epoch_us(ts) - epoch_us(lap_start)) * 8 // (epoch_us(lap_end) - epoch_us(lap_start))
               AS part
    FROM lap_samples GROUP BY ALL
)
JOIN src_sessions USING (session_ref)
WHERE circuit IS NOT NULL
GROUP BY ALL
HAVING count(*) = 8
