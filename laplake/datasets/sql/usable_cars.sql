SELECT * FROM src_entrants
ANTI JOIN (FROM src_laps WHERE lap_end < lap_start) USING (session_ref, driver_number)
