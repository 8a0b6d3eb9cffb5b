-- uses: current_results
SELECT r.*, series_id, year, round_number, session_type
FROM current_results r JOIN src_sessions USING (session_ref)
