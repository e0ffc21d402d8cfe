SELECT study_id, subject_id, count(*) OVER subject AS event_count,
    count(DISTINCT adverse_event) OVER subject AS distinct_events,
    min(onset_date) OVER subject AS first_onset, max(onset_date) OVER subject AS last_onset,
    severity AS worst_severity, adverse_event AS worst_event, onset_date AS worst_onset
FROM processed_history
WINDOW subject AS (PARTITION BY study_id, subject_id)
QUALIFY row_number() OVER (subject
    ORDER BY list_position(['MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING'], severity) DESC NULLS LAST,
    onset_date, adverse_event, severity) = 1
