WITH stored AS (
    SELECT 'processed' AS zone, study_id, ingestion_timestamp, true AS stays FROM processed_history
    UNION ALL SELECT 'quarantine', study_id, ingestion_timestamp, true FROM quarantine_history
    UNION ALL SELECT if(validation_error IS NULL, 'processed', 'quarantine'), study_id, landed_at,
        file_id NOT IN (SELECT file_id FROM {resent_files})
    FROM {validated:raw_adverse_events}
)
SELECT zone, study_id, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    max(ingestion_timestamp) FILTER (stays) AS last_ingested
FROM stored GROUP BY zone, study_id
