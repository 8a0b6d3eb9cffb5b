-- uses: racing_laps
WITH stops AS (
    SELECT l.session_ref, l.driver_number, l.lap_number,
           (row_number() OVER (
               PARTITION BY l.session_ref, l.driver_number ORDER BY l.lap_number))::INT
               AS stop_number,
           l.pit_in,
           CASE WHEN o.pit_out > l.pit_in THEN epoch_us(o.pit_out) - epoch_us(l.pit_in) END
               AS lane_time,
           l.compound AS compound_before, o.compound AS compound_after
    FROM racing_laps l
    LEFT JOIN racing_laps o ON o.session_ref = l.session_ref AND o.driver_number = l.driver_number
                           AND o.lap_number = l.lap_number + 1
    WHERE l.pit_in IS NOT NULL
)
SELECT *, CASE WHEN lane_time IS NOT NULL
               THEN rank() OVER (PARTITION BY session_ref ORDER BY lane_time NULLS LAST) END::INT
          AS session_rank
FROM stops
