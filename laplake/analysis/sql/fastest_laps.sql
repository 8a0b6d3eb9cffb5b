-- uses: current_laps
SELECT session_ref, driver_number, lap_number, lap_time, compound,
       (rank() OVER (PARTITION BY session_ref ORDER BY lap_time))::INT AS session_rank,
       lap_time - min(lap_time) OVER (PARTITION BY session_ref) AS gap_to_best
FROM (
    FROM current_laps WHERE lap_time > 0
    QUALIFY row_number() OVER (
        PARTITION BY session_ref, driver_number ORDER BY lap_time, lap_number) = 1
)
