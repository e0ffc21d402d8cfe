SELECT * EXCLUDE (ingestion_timestamp, onset_day, report_day), report_day - onset_day AS days_to_report
FROM {dated:processed_history}
WHERE severity IN ('SEVERE', 'LIFE_THREATENING')
ORDER BY onset_date DESC
