-- uses: requested_weekends
SELECT DISTINCT series_id, year FROM requested_weekends ORDER BY series_id, year
