SELECT * FROM quarantine_history
ORDER BY ingestion_timestamp DESC,
    subject_id, study_id, adverse_event, severity, onset_date, report_date, validation_error
LIMIT 200
