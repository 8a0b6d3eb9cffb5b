SELECT * FROM src_entrants SEMI JOIN src_laps USING (session_ref, driver_number)
