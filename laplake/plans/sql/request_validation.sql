WITH checked AS (
    SELECT *,
           CASE WHEN year IS NULL OR year NOT BETWEEN 1000 AND 9999 THEN 'bad_year'
                WHEN round_number IS NULL OR round_number NOT BETWEEN 0 AND 99 THEN 'bad_round'
           END AS fault,
           min(request_id) OVER weekend AS first_id,
           bool_or(force_rewrite IS TRUE) OVER weekend AS any_forced
    FROM race_requests
    WHERE kind = 'download'
    WINDOW weekend AS (PARTITION BY series_id, year, round_number)
)
SELECT request_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN first_id < request_id THEN 'repeat'
            WHEN NOT EXISTS (FROM src_schedule e WHERE e.series_id = c.series_id
                             AND e.season = c.year AND e.round_number = c.round_number)
                THEN 'unscheduled'
            ELSE 'ok' END AS verdict,
       CASE WHEN fault IS NULL THEN first_id END AS kept_request_id,
       CASE WHEN fault IS NULL THEN any_forced END AS is_forced
FROM checked c
