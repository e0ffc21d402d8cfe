WITH first_reports AS (
    SELECT study_id, severity, lag, CASE severity WHEN 'LIFE_THREATENING' THEN 7 WHEN 'SEVERE' THEN 15 END AS deadline_days
    FROM {validated:processed_history} WHERE lag IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, study_id, adverse_event, onset_date ORDER BY lag, deadline_days NULLS LAST) = 1
)
SELECT study_id, severity, deadline_days, count(*) AS cases, count(*) FILTER (lag > deadline_days) AS late_cases,
    floor(10000 * (cases - late_cases) / cases + 0.5) / 100 AS on_time_pct
FROM first_reports WHERE deadline_days IS NOT NULL GROUP BY 1, 2, 3
