-- uses: ready_sessions
WITH records AS (
    SELECT session_ref, driver_number,
           list({'attr_name': attr_name, 'attr_value': attr_value} ORDER BY attr_name) AS attributes
    FROM (SELECT session_ref, driver_number, attr_name, max(attr_value) AS attr_value
          FROM src_driver_info GROUP BY ALL)
    GROUP BY ALL
)
SELECT session_ref, driver_number,
       row_number() OVER (PARTITION BY session_ref ORDER BY driver_order, driver_number) - 1
           AS row_index,
       coalesce(attributes, []) AS attributes, s.* EXCLUDE (session_ref)
FROM src_entrants
JOIN ready_sessions s USING (session_ref)
LEFT JOIN records USING (session_ref, driver_number)
