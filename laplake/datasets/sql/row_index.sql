SELECT session_ref, seq, driver_number, lap_number,
       row_number() OVER (PARTITION BY session_ref ORDER BY seq) - 1 AS row_index
FROM src_laps
