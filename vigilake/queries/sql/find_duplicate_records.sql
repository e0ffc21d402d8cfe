SELECT subject_id, study_id, adverse_event, severity, onset_date, report_date,
    count(*) AS copies, count(DISTINCT ingestion_timestamp) AS runs,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM processed_history GROUP BY ALL HAVING copies > 1
