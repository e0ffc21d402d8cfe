-- The input with its two dates as onset_day and report_day, null unless they are real days.
SELECT *,
    CASE WHEN regexp_full_match(onset_date, '\d{4}-\d\d-\d\d') AND onset_date >= '0001'
        THEN try_cast(onset_date AS DATE) END AS onset_day,
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') AND report_date >= '0001'
        THEN try_cast(report_date AS DATE) END AS report_day
FROM {input}
