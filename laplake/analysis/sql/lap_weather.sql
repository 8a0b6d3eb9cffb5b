-- uses: current_laps
SELECT l.session_ref, driver_number, lap_number, lap_time, w.ts AS weather_ts,
       air_temp, track_temp, wind_speed, rainfall
FROM current_laps l LEFT JOIN src_weather w ON w.session_ref = l.session_ref AND w.ts <= lap_start
QUALIFY row_number() OVER (
    PARTITION BY l.session_ref, driver_number, lap_number ORDER BY w.ts DESC, w.seq DESC) = 1
