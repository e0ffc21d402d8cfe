-- Two rows that agree in five fields agree wholly in the first three or in the last three.
WITH q AS (SELECT *, row_number() OVER () AS row_no FROM quarantine_history), pairs AS (
    SELECT q, p FROM q JOIN processed_history AS p USING (subject_id, study_id, severity)
    UNION ALL SELECT q, p FROM q JOIN processed_history AS p USING (adverse_event, onset_date, report_date)
)
SELECT q.subject_id, q.study_id, q.adverse_event, q.severity, q.onset_date, q.report_date, q.ingestion_timestamp,
    count(DISTINCT [p.subject_id, p.study_id, p.adverse_event, p.severity, p.onset_date, p.report_date]) AS candidates,
    min(p.ingestion_timestamp) AS first_resubmitted_at
FROM pairs
WHERE p.ingestion_timestamp > q.ingestion_timestamp AND 5 = list_sum([
    p.subject_id = q.subject_id, p.study_id = q.study_id, p.adverse_event = q.adverse_event,
    p.severity = q.severity, p.onset_date = q.onset_date, p.report_date = q.report_date]::INTEGER[])
GROUP BY q
