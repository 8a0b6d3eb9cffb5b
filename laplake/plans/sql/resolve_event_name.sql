WITH events AS (
    SELECT r.request_id, r.series_id, r.year, r.session_type,
           min(e.round_number) AS round_number, count(DISTINCT e.round_number) AS match_count
    FROM race_requests r
    LEFT JOIN src_schedule e
      ON e.series_id = r.series_id AND e.season = r.year AND e.round_number > 0
     AND lower(trim(e.event_name, ' ')) = lower(trim(r.event_name, ' '))
    WHERE r.kind = 'compare'
    GROUP BY ALL
)
SELECT request_id, round_number, match_count, session_ref,
       CASE WHEN round_number IS NULL THEN 'no_event' WHEN session_ref IS NULL THEN 'no_session'
            WHEN NOT is_loaded THEN 'not_loaded' ELSE 'found' END AS outcome
FROM events LEFT JOIN src_sessions USING (series_id, year, round_number, session_type)
