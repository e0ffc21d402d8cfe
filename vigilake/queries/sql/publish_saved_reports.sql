SELECT 'newest_valid_records' AS report_name, least(count(*), 100) AS result_rows FROM processed_history
UNION ALL SELECT 'events_by_study_severity', count(DISTINCT (study_id, severity)) FROM processed_history
UNION ALL SELECT 'high_severity_events', count(*) FROM processed_history
    WHERE severity IN ('SEVERE', 'LIFE_THREATENING')
UNION ALL SELECT 'study_partition_check', count(DISTINCT study_id) FROM processed_history
UNION ALL SELECT 'quarantine_audit', least(count(*), 200) FROM quarantine_history
UNION ALL SELECT 'quarantine_error_summary', count(DISTINCT validation_error) FROM quarantine_history
UNION ALL SELECT 'quality_ratio_per_run', count(DISTINCT date_trunc('minute', ingestion_timestamp))
    FROM (FROM processed_history UNION ALL BY NAME FROM quarantine_history)
