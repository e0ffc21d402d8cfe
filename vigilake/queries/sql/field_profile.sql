SELECT field_name, count(*) AS total_rows, count(*) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    count(*) FILTER (regexp_full_match(text, '[\pZ\t-\r\x1c-\x1f\x85]+')) AS whitespace_rows,
    count(DISTINCT text) AS distinct_values, max(length(text))::INTEGER AS max_length
FROM raw_adverse_events UNPIVOT INCLUDE NULLS (
    text FOR field_name IN (subject_id, study_id, adverse_event, severity, onset_date, report_date))
GROUP BY field_name
