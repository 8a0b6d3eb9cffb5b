-- uses: ingest_outcomes, distinct_seasons
SELECT series_id, year, round_number, session_type, session_ref, dataset,
       printf('%04d%02d%s_%s.parquet', year, round_number, session_type, dataset) AS artifact,
       status
FROM ingest_outcomes, unnest(['drivers', 'laps', 'weather', 'race_control', 'results', 'status',
                              'telemetry', 'positions']) AS d(dataset)
UNION ALL
SELECT series_id, year, NULL, NULL, NULL, 'schedule', year || '_schedule.parquet',
       CASE WHEN EXISTS (FROM src_schedule e WHERE e.series_id = s.series_id AND e.season = s.year)
            THEN 'ready' ELSE 'not_found' END
FROM distinct_seasons s
