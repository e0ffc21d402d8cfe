SELECT subject_id, study_id, adverse_event, severity, onset_date, report_date, count(*) AS copies,
    first(validation_error ORDER BY ingestion_timestamp DESC, validation_error) AS validation_error
FROM {with_record:quarantine_history}
WHERE record NOT IN (SELECT record FROM {with_record:quarantine_corrections})
GROUP BY ALL
