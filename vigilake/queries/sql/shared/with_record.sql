-- The input with its six fields as one text, in which null equals null.
SELECT *, to_json([subject_id, study_id, adverse_event, severity, onset_date, report_date])::VARCHAR AS record
FROM {input}
