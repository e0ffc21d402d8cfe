-- FATAL passes exactly where an allowed severity would.
WITH stored AS (
    SELECT * EXCLUDE (validation_error) REPLACE (if(severity = 'FATAL', 'MILD', severity) AS severity),
        severity AS stored_severity, validation_error AS old_error
    FROM (SELECT * FROM quarantine_history UNION ALL BY NAME SELECT * FROM processed_history)
)
SELECT subject_id, study_id, adverse_event, stored_severity AS severity, onset_date, report_date, ingestion_timestamp,
    if(old_error IS NULL, 'processed', 'quarantine') AS old_zone, old_error,
    if(validation_error IS NULL, 'processed', 'quarantine') AS new_zone, validation_error AS new_error
FROM {validated:stored} WHERE validation_error IS DISTINCT FROM old_error
