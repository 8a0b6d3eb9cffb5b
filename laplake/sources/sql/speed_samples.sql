-- uses: latest_samples
SELECT * FROM latest_samples WHERE speed BETWEEN 0 AND 400
