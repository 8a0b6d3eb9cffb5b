-- uses: requested_weekends, session_types, addressable_sessions
SELECT series_id, year, round_number, session_type, session_ref,
       CASE WHEN session_ref IS NULL THEN 'not_found'
            WHEN NOT is_loaded THEN 'not_loaded' ELSE 'ready' END AS status,
       CASE WHEN session_ref IS NULL THEN 'Session not found: '
            WHEN NOT is_loaded THEN 'Session not loaded: ' END
           || printf('%04d%02d%s', year, round_number, session_type) AS message
FROM (FROM requested_weekends, session_types)
LEFT JOIN addressable_sessions USING (series_id, year, round_number, session_type)
