SELECT subject_id, study_id, adverse_event, severity, onset_date, report_date, ingestion_timestamp
FROM {repaired:quarantine_history} WHERE mended
