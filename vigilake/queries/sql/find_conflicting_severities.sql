SELECT subject_id, study_id, adverse_event, onset_date, report_date,
    arg_min(severity, grade) AS mildest_severity, arg_max(severity, grade) AS worst_severity, count(*) AS reports
FROM (SELECT *, list_position(['MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING'], severity) AS grade FROM processed_history)
WHERE grade IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT severity) > 1
