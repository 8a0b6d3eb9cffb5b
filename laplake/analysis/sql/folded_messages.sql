SELECT DISTINCT session_ref, seq, ts,
       translate(regexp_replace(message, '[ \t\n\v\f\r]+', ' ', 'g'),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS body
FROM src_race_control
