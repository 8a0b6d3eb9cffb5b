SELECT * FROM src_laps
QUALIFY row_number() OVER (
    PARTITION BY session_ref, driver_number, lap_number ORDER BY seq DESC) = 1
