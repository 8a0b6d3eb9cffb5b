SELECT DISTINCT session_ref, s.seq AS sample_seq, l.seq AS lap_seq, driver_number, lap_number,
       ts, x, y
FROM src_pos_data s JOIN src_laps l USING (session_ref, driver_number)
WHERE ts BETWEEN lap_start AND lap_end
