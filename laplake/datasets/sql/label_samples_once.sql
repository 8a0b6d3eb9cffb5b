-- uses: current_laps
SELECT s.session_ref, s.seq, s.driver_number, s.ts, s.speed, l.lap_number,
       epoch_us(s.ts) - epoch_us(l.lap_start) AS time_in_lap
FROM src_car_data s
LEFT JOIN current_laps l
  ON l.session_ref = s.session_ref AND l.driver_number = s.driver_number
 AND l.lap_start <= s.ts AND s.ts < l.lap_end
QUALIFY row_number() OVER (PARTITION BY s.session_ref, s.seq ORDER BY l.lap_number DESC) = 1
