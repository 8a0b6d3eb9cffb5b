-- uses: resolve_event_name
SELECT request_id, side, e.session_ref, driver, lap_number, lap_time
FROM race_requests
JOIN resolve_event_name e USING (request_id),
     LATERAL (VALUES ('a', driver_a), ('b', driver_b)) sides(side, driver),
     src_laps l
WHERE outcome = 'found' AND l.session_ref = e.session_ref
  AND driver = CASE WHEN regexp_full_match(driver, '[0-9]+') THEN driver_number ELSE driver_code END
QUALIFY row_number() OVER (PARTITION BY request_id, side, lap_number ORDER BY seq DESC) = 1
