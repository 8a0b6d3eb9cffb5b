-- uses: ready_sessions, transpose_drivers
SELECT session_ref, driver_number,
       row_number() OVER (PARTITION BY session_ref ORDER BY driver_order, driver_number) - 1
           AS row_index,
       driver_code, full_name, team_name, country, profile, s.* EXCLUDE (session_ref)
FROM src_entrants
JOIN ready_sessions s USING (session_ref)
LEFT JOIN transpose_drivers USING (session_ref, driver_number)
