SELECT feed, session_ref, driver_number, ts AS gap_start,
       lead(ts) OVER (PARTITION BY feed, session_ref, driver_number ORDER BY ts) AS gap_end,
       epoch_us(gap_end) - epoch_us(ts) AS duration
FROM (
    SELECT 'src_car_data' AS feed, session_ref, driver_number, ts FROM src_car_data
    UNION SELECT 'src_pos_data', session_ref, driver_number, ts FROM src_pos_data
)
QUALIFY duration > 3000000
