-- uses: addressable_sessions
SELECT session_ref, series_id, session_id FROM addressable_sessions
