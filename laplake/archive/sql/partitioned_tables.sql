-- uses: ready_sessions, dataset_sizes
SELECT series_id,
       printf('%04d%02d%s_%s.parquet', year, round_number, session_type, dataset) AS artifact,
       size AS row_count
FROM ready_sessions JOIN dataset_sizes USING (session_ref)
UNION ALL
SELECT series_id, printf('%04d_schedule.parquet', season), count(*) FROM src_schedule GROUP BY ALL
