-- uses: current_laps
SELECT l.*, s.session_type, s.circuit, s.round_number
FROM current_laps l JOIN src_sessions s USING (session_ref)
WHERE s.session_type IN ('R', 'S')
