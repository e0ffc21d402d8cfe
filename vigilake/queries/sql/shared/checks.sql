-- The outcome of each of the eleven checks on each new record.
WITH records AS {dated:raw_adverse_events}
SELECT file_id, line_no, 'required' AS rule, field_name, raw_value,
    regexp_full_match(coalesce(raw_value, ''), '[\pZ\t-\r\x1c-\x1f\x85]*') AS failed
FROM records UNPIVOT INCLUDE NULLS (
    raw_value FOR field_name IN (subject_id, study_id, adverse_event, severity, onset_date, report_date))
UNION ALL SELECT file_id, line_no, 'subject_id_format', 'subject_id', subject_id,
    subject_id <> '' AND NOT regexp_full_match(subject_id, 'SUB-\d{5}') FROM records
UNION ALL SELECT file_id, line_no, 'severity_value', 'severity', severity,
    severity NOT IN ('', 'MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING') FROM records
UNION ALL SELECT file_id, line_no, 'date_format', 'onset_date', onset_date,
    onset_date <> '' AND onset_day IS NULL FROM records
UNION ALL SELECT file_id, line_no, 'date_format', 'report_date', report_date,
    report_date <> '' AND report_day IS NULL FROM records
UNION ALL SELECT file_id, line_no, 'date_order', 'report_date', report_date, report_day < onset_day FROM records
