-- uses: lap_time_series
SELECT request_id, lap_number, session_ref, a.lap_time AS lap_time_a, b.lap_time AS lap_time_b,
       a.lap_time - b.lap_time AS difference
FROM (FROM lap_time_series WHERE side = 'a') a
FULL JOIN (FROM lap_time_series WHERE side = 'b') b USING (request_id, lap_number, session_ref)
