-- uses: addressable_sessions
SELECT session_ref, series_id, year, round_number, session_type, session_start_time, t0_date
FROM addressable_sessions
WHERE is_loaded
