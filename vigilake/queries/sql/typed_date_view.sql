SELECT subject_id, study_id, adverse_event, severity, onset_day AS onset_date, report_day AS report_date,
    ingestion_timestamp
FROM {dated:processed_history}
