WITH changes AS (
    SELECT DISTINCT *, list_position(
        ['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date'], field_name) AS field_no
    FROM {with_record:quarantine_corrections} WHERE field_no IS NOT NULL
), quarantined AS (
    SELECT record, count(*) AS copies FROM {with_record:quarantine_history} GROUP BY record
)
SELECT correction_id, field_name,
    if(row_number() OVER series = 1,
        [subject_id, study_id, adverse_event, severity, onset_date, report_date][field_no],
        lag(new_value) OVER series) AS old_value,
    new_value, corrected_at AS valid_from, lead(corrected_at) OVER series AS valid_to,
    coalesce(copies, 0) AS matched_rows
FROM changes LEFT JOIN quarantined USING (record)
WINDOW series AS (PARTITION BY record, field_name ORDER BY corrected_at, correction_id)
