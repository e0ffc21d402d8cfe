WITH versions AS (
    SELECT *, true AS is_old FROM processed_history
    UNION ALL BY NAME SELECT *, false AS is_old FROM {new_valid_records}
)
SELECT subject_id, study_id, adverse_event, severity, onset_date, report_date, ingestion_timestamp,
    CASE WHEN is_old THEN 'unchanged' WHEN bool_or(is_old) OVER same_case THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM versions
WINDOW same_case AS (PARTITION BY subject_id, study_id, adverse_event, onset_date)
QUALIFY row_number() OVER (same_case ORDER BY report_date DESC, ingestion_timestamp DESC,
    list_position(['MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING'], severity) DESC NULLS LAST,
    severity DESC, is_old DESC) = 1
