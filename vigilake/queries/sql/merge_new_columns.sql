SELECT study_id, outcome, count(*) AS record_count, min(ingestion_timestamp) AS first_ingested
FROM (FROM processed_history UNION ALL BY NAME FROM {new_valid_records})
GROUP BY study_id, outcome
