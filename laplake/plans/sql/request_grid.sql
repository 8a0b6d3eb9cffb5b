-- uses: session_types, addressable_sessions
SELECT series_id, year, round_number, session_type,
       (row_number() OVER (PARTITION BY series_id, year ORDER BY round_number, type_order))::INT
           AS try_order,
       printf('%04d%02d%s', year, round_number, session_type) AS session_id, session_ref, is_loaded
FROM (
    SELECT DISTINCT series_id, season AS year, r::INT AS round_number, session_type, type_order
    FROM src_schedule, range(30) AS rounds(r), session_types
    WHERE season BETWEEN 1000 AND 9999
)
LEFT JOIN addressable_sessions USING (series_id, year, round_number, session_type)
