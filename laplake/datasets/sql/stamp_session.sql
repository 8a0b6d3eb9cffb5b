-- uses: ready_sessions
SELECT * FROM src_entrants JOIN ready_sessions USING (session_ref)
