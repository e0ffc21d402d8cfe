SELECT (grouping(study_id) + grouping(severity) + grouping(onset_month))::INTEGER AS rollup_level,
    study_id, severity, onset_month, count(*) AS event_count, count(DISTINCT subject) AS subject_count
FROM (SELECT *, left(onset_date, 7) AS onset_month, [study_id, subject_id] AS subject FROM processed_history)
GROUP BY ROLLUP (study_id, severity, onset_month) HAVING event_count > 0
