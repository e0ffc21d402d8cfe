WITH stored AS (
    SELECT 'processed' AS zone, study_id, ingestion_timestamp, false AS is_new FROM processed_history
    UNION ALL SELECT 'quarantine', study_id, ingestion_timestamp, false FROM quarantine_history
    UNION ALL SELECT if(validation_error IS NULL, 'processed', 'quarantine'), study_id, landed_at, true
    FROM {validated:raw_adverse_events}
)
SELECT zone, study_id, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after, max(ingestion_timestamp) AS last_ingested
FROM stored GROUP BY zone, study_id
