WITH days AS (
    SELECT *, list_position(['MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING'], severity) AS grade
    FROM {dated:processed_history} WHERE report_day IS NOT NULL AND grade IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, subject_id, adverse_event, report_day ORDER BY grade DESC) = 1
)
SELECT study_id, subject_id, adverse_event, report_date, severity,
    lag(report_date) OVER series AS previous_report_date, lag(severity) OVER series AS previous_severity,
    report_day - lag(report_day) OVER series AS days_between
FROM days
WINDOW series AS (PARTITION BY study_id, subject_id, adverse_event ORDER BY report_day)
QUALIFY grade > lag(grade) OVER series
