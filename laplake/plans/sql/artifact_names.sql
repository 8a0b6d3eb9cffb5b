-- uses: wanted_artifacts
SELECT series_id, dataset, artifact FROM wanted_artifacts
