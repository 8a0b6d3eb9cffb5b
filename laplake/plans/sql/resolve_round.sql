-- uses: requested_weekends
SELECT series_id, year, round_number, session_type, session_ref, is_loaded
FROM requested_weekends JOIN src_sessions USING (series_id, year, round_number)
WHERE round_number > 0
