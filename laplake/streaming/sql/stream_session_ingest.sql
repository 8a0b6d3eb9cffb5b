-- uses: addressable_sessions, dataset_sizes
SELECT session_ref, dataset, series_id, session_id || '_' || dataset || '.parquet' AS artifact,
       CASE WHEN size IS NULL AND dataset IN ('drivers', 'telemetry', 'positions') THEN 'no_data'
            ELSE 'written' END AS status,
       coalesce(size, 0) AS row_count
FROM (FROM addressable_sessions, unnest(['drivers', 'laps', 'weather', 'race_control', 'results',
                                         'status', 'telemetry', 'positions']) AS d(dataset))
LEFT JOIN dataset_sizes USING (session_ref, dataset)
WHERE is_loaded
