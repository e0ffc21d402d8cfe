SELECT if(mended.validation_error IS NULL, 'processed', 'quarantine') AS zone,
    mended.subject_id, mended.study_id, mended.adverse_event, mended.severity, mended.onset_date, mended.report_date,
    fields_corrected, mended.validation_error, last_corrected_at AS ingestion_timestamp
FROM {with_record:quarantine_history} JOIN {corrected_records} AS mended USING (record)
