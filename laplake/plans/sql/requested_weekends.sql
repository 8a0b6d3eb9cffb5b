SELECT DISTINCT series_id, year, round_number
FROM race_requests
WHERE kind = 'download' AND year BETWEEN 1000 AND 9999 AND round_number BETWEEN 0 AND 99
