-- uses: backfill_outcomes
SELECT series_id, artifact, status, row_count FROM backfill_outcomes
