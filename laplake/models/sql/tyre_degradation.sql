-- uses: racing_laps
WITH kept AS (
    FROM racing_laps
    WHERE circuit IS NOT NULL AND lap_number > 1 AND lap_time > 0 AND tyre_life IS NOT NULL
      AND compound <> 'UNKNOWN' AND pit_in IS NULL AND pit_out IS NULL
    QUALIFY lap_time * 100
            <= min(lap_time) OVER (PARTITION BY session_ref, driver_number, compound) * 107
), centred AS (
    SELECT *, tyre_life - avg(tyre_life) OVER car AS age,
           (lap_time - avg(lap_time) OVER car) / 1e6 AS loss
    FROM kept
    WINDOW car AS (PARTITION BY session_ref, driver_number, compound)
)
SELECT circuit, compound, count(*) AS lap_count,
       count(DISTINCT (session_ref, driver_number)) AS car_count,
       sum(age * loss) / nullif(sum(age * age), 0) AS seconds_per_lap
FROM centred
GROUP BY ALL
