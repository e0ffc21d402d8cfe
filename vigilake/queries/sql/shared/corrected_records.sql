-- For each `record` with a correction: its corrected fields, validated again.
WITH winners AS (
    SELECT * FROM {with_record:quarantine_corrections}
    WHERE field_name IN ('subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date')
    QUALIFY row_number() OVER (PARTITION BY record, field_name ORDER BY corrected_at DESC, correction_id DESC) = 1
), gathered AS (
    SELECT record, subject_id, study_id, adverse_event, severity, onset_date, report_date,
        map(list(field_name ORDER BY field_name), list(new_value ORDER BY field_name)) AS fixes,
        count(*)::INTEGER AS fields_corrected, max(corrected_at) AS last_corrected_at
    FROM winners GROUP BY ALL
), mended AS (
    SELECT record, fields_corrected, last_corrected_at,
        if(map_contains(fixes, 'subject_id'), fixes['subject_id'], subject_id) AS subject_id,
        if(map_contains(fixes, 'study_id'), fixes['study_id'], study_id) AS study_id,
        if(map_contains(fixes, 'adverse_event'), fixes['adverse_event'], adverse_event) AS adverse_event,
        if(map_contains(fixes, 'severity'), fixes['severity'], severity) AS severity,
        if(map_contains(fixes, 'onset_date'), fixes['onset_date'], onset_date) AS onset_date,
        if(map_contains(fixes, 'report_date'), fixes['report_date'], report_date) AS report_date
    FROM gathered
)
SELECT * FROM {validated:mended}
