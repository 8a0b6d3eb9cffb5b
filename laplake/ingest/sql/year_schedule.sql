SELECT series_id, season AS year, round_number, event_name, event_format, event_date, country,
       session_types, (event_format = 'testing') IS TRUE AS is_testing
FROM src_schedule
