SELECT session_ref, driver_number,
       max(attr_value) FILTER (attr_name = 'driver_code') AS driver_code,
       max(attr_value) FILTER (attr_name = 'full_name') AS full_name,
       max(attr_value) FILTER (attr_name = 'team_name') AS team_name,
       max(attr_value) FILTER (attr_name = 'country') AS country,
       max(attr_value) FILTER (attr_name = 'profile') AS profile
FROM src_driver_info
WHERE attr_name IN ('driver_code', 'full_name', 'team_name', 'country', 'profile')
GROUP BY ALL
