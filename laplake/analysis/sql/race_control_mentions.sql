-- uses: folded_messages
SELECT DISTINCT session_ref, seq, driver_number, ts,
       CASE WHEN body LIKE '%PENALTY%' THEN 'penalty'
            WHEN body LIKE '%REINSTATED%' THEN 'reinstated'
            WHEN body LIKE '%DELETED%' THEN 'deleted'
            WHEN body LIKE '%UNDER REVIEW%' THEN 'review'
            WHEN body LIKE '%BLUE FLAG%' THEN 'blue_flag' ELSE 'other' END AS decision,
       try_cast(regexp_extract(body, '(?:^|[^0-9])([0-9]{1,3}) SECOND PENALTY', 1) AS INT)
           AS penalty_seconds,
       driver_order IS NOT NULL AS is_listed
FROM (
    SELECT *, unnest(regexp_extract_all(body, '([0-9]+) \([A-Z]{3}\)', 1)) AS driver_number
    FROM folded_messages
)
LEFT JOIN src_entrants USING (session_ref, driver_number)
