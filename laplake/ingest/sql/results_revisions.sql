SELECT session_ref, driver_number, (row_number() OVER car)::INT AS revision,
       finish_position, points,
       received_at AS valid_from, lead(received_at) OVER car AS valid_to,
       lead(seq) OVER car IS NULL AS is_current,
       lag(finish_position) OVER car - finish_position AS places_gained
FROM (SELECT DISTINCT * FROM src_results)
WINDOW car AS (PARTITION BY session_ref, driver_number ORDER BY seq)
