SELECT * FROM src_entrants LEFT JOIN src_driver_info USING (session_ref, driver_number)
