-- uses: backfill_outcomes, ingest_outcomes
SELECT series_id, year, round_number, session_type,
       printf('%04d%02d%s', year, round_number, session_type) AS session_id,
       CASE status WHEN 'ready' THEN 'ingested' ELSE status END AS outcome, message,
       (SELECT string_agg(dataset, ',' ORDER BY list_position(
                   ['drivers', 'laps', 'weather', 'race_control', 'results', 'status', 'telemetry',
                    'positions'], dataset))
        FROM backfill_outcomes b WHERE b.session_ref = o.session_ref AND b.status = 'written'
       ) AS datasets_written
FROM ingest_outcomes o
