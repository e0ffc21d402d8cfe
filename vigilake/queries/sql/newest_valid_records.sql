SELECT * FROM processed_history
ORDER BY ingestion_timestamp DESC, subject_id, study_id, adverse_event, severity, onset_date, report_date
LIMIT 100
