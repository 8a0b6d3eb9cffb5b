SELECT session_ref, seq, ts, status, 'status' AS dataset, NULL AS flag FROM src_status
UNION ALL
SELECT session_ref, seq, ts, NULL, 'race_control', flag FROM src_race_control
