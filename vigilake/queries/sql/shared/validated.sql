-- The input with its validation_error, and with `lag`, the days between two real dates.
SELECT * EXCLUDE (onset_day, report_day),
    report_day - onset_day AS lag,
    nullif(concat_ws(', ',
        nullif(array_to_string([
            'Missing required field: ' || field[1]
            FOR field IN [
                ['subject_id', subject_id], ['study_id', study_id], ['adverse_event', adverse_event],
                ['severity', severity], ['onset_date', onset_date], ['report_date', report_date]
            ]
            IF regexp_full_match(coalesce(field[2], ''), '[\pZ\t-\r\x1c-\x1f\x85]*')
        ], ', '), ''),
        CASE WHEN subject_id <> '' AND NOT regexp_full_match(subject_id, 'SUB-\d{5}')
            THEN 'Invalid subject_id format: ''' || subject_id || '''' END,
        CASE WHEN severity NOT IN ('', 'MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING')
            THEN 'Invalid severity value: ''' || severity || '''' END,
        CASE WHEN onset_date <> '' AND onset_day IS NULL
            THEN 'Invalid onset_date format: ''' || onset_date || '''' END,
        CASE WHEN report_date <> '' AND report_day IS NULL
            THEN 'Invalid report_date format: ''' || report_date || '''' END,
        CASE WHEN report_day < onset_day
            THEN 'report_date ''' || report_date || ''' is before onset_date ''' || onset_date || '''' END
    ), '') AS validation_error
FROM {dated:{input}}
