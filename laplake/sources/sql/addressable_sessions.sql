SELECT *, printf('%04d%02d%s', year, round_number, session_type) AS session_id
FROM src_sessions
WHERE round_number > 0 OR test_number = 1
