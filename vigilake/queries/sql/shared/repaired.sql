-- The input with repaired formats, and whether that changes a record and makes it valid.
WITH trimmed AS (
    SELECT * REPLACE (
        translate(trim(subject_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS subject_id,
        translate(trim(severity, ' '), 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ__') AS severity,
        regexp_replace(trim(onset_date, ' '), '^(\d\d)-(\d\d)-(\d{4})$', '\3-\2-\1') AS onset_date,
        regexp_replace(trim(report_date, ' '), '^(\d\d)-(\d\d)-(\d{4})$', '\3-\2-\1') AS report_date
    ), [subject_id, severity, onset_date, report_date] AS delivered
    FROM (SELECT * EXCLUDE (validation_error) FROM {input})
), repaired AS (
    SELECT * REPLACE (
        regexp_replace(onset_date, '^(\d{4})(?:/(\d\d)/|(\d\d))(\d\d)$', '\1-\2\3-\4') AS onset_date,
        regexp_replace(report_date, '^(\d{4})(?:/(\d\d)/|(\d\d))(\d\d)$', '\1-\2\3-\4') AS report_date
    ) FROM trimmed
)
SELECT *, validation_error IS NULL AND delivered <> [subject_id, severity, onset_date, report_date] AS mended
FROM {validated:repaired}
