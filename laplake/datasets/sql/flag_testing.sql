-- uses: year_schedule
SELECT series_id, year, round_number, event_name, event_format, is_testing FROM year_schedule
