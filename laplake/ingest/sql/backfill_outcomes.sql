-- uses: wanted_artifacts, dataset_sizes
WITH sized AS (
    SELECT *, coalesce(size, (SELECT count(*) FROM src_schedule e WHERE w.dataset = 'schedule'
                              AND e.series_id = w.series_id AND e.season = w.year)) AS found
    FROM wanted_artifacts w LEFT JOIN dataset_sizes USING (session_ref, dataset)
), settled AS (
    SELECT * REPLACE (
        CASE WHEN status <> 'ready' THEN status
             WHEN found = 0 AND dataset IN ('drivers', 'telemetry', 'positions') THEN 'no_data'
             ELSE 'written' END AS status)
    FROM sized
)
SELECT * EXCLUDE (size, found), CASE WHEN status = 'written' THEN found END AS row_count
FROM settled
