WITH records AS {dated:quarantine_history}, faults AS (
    SELECT 'subject_id' AS field_name, subject_id AS text FROM records
        WHERE NOT regexp_full_match(subject_id, 'SUB-\d{5}')
    UNION ALL SELECT 'severity', severity FROM records
        WHERE severity NOT IN ('MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING')
    UNION ALL SELECT 'onset_date', onset_date FROM records WHERE onset_day IS NULL
    UNION ALL SELECT 'report_date', report_date FROM records WHERE report_day IS NULL
)
SELECT field_name,
    regexp_replace(regexp_replace(regexp_replace(text, '\d', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g') AS shape,
    sum(copies)::BIGINT AS value_count, count(*) AS distinct_values,
    first(text ORDER BY copies DESC, text) AS commonest_value
FROM (SELECT field_name, text, count(*) AS copies FROM faults WHERE text <> '' GROUP BY ALL)
GROUP BY 1, 2
