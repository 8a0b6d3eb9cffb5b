SELECT * FROM src_results
QUALIFY row_number() OVER (PARTITION BY session_ref, driver_number ORDER BY seq DESC) = 1
