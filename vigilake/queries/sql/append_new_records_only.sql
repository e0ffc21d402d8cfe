SELECT subject_id, study_id, adverse_event, severity, onset_date, report_date,
    min(ingestion_timestamp) AS ingestion_timestamp
FROM {new_valid_records}
ANTI JOIN processed_history USING (subject_id, study_id, adverse_event, severity, onset_date, report_date)
GROUP BY ALL
