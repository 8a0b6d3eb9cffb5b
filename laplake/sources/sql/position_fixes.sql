SELECT * FROM (
    SELECT * FROM src_pos_data
    QUALIFY row_number() OVER (PARTITION BY session_ref, driver_number, ts ORDER BY seq DESC) = 1
)
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)
