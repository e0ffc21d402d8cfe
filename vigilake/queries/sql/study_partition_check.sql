SELECT study_id, count(*) AS total_records, min(onset_date) AS earliest_onset, max(onset_date) AS latest_onset,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM processed_history GROUP BY ALL ORDER BY 1
