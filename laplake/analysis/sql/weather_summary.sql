WITH readings AS (
    FROM src_weather
    QUALIFY row_number() OVER (PARTITION BY session_ref, ts ORDER BY seq DESC) = 1
), compared AS (
    SELECT *, lag(rainfall) OVER (PARTITION BY session_ref, rainfall IS NULL ORDER BY ts) AS earlier
    FROM readings
)
SELECT session_ref, count(*) AS reading_count, min(air_temp) AS min_air_temp,
       max(air_temp) AS max_air_temp, avg(track_temp) AS mean_track_temp,
       max(wind_speed) AS max_wind_speed, avg(rainfall::INT) AS rain_share,
       count(*) FILTER (rainfall AND earlier IS NOT TRUE) AS rain_spells,
       min(ts) FILTER (rainfall) AS first_rain
FROM compared
GROUP BY ALL
