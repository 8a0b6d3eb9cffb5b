-- uses: ready_sessions
SELECT session_ref, row_number() OVER (PARTITION BY session_ref ORDER BY seq) - 1 AS row_index,
       * EXCLUDE (session_ref, seq, received_at)
FROM src_laps JOIN ready_sessions USING (session_ref)
