-- uses: racing_laps
SELECT session_ref, driver_number, count(*) AS lap_count, median(lap_time::DOUBLE) AS median_time,
       avg(lap_time) AS mean_time, stddev_samp(lap_time) AS stddev_time,
       (rank() OVER (PARTITION BY session_ref ORDER BY median_time))::INT AS pace_rank
FROM (
    FROM racing_laps
    WHERE lap_time > 0 AND lap_number > 1 AND pit_in IS NULL AND pit_out IS NULL
    QUALIFY lap_time * 100 <= min(lap_time) OVER (PARTITION BY session_ref, driver_number) * 107
)
GROUP BY session_ref, driver_number
