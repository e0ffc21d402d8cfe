SELECT date_trunc('minute', ingestion_timestamp) AS run_window,
    count(*) - count(validation_error) AS valid_records,
    count(validation_error) AS invalid_records,
    count(*) AS total_records,
    floor(10000 * valid_records / total_records + 0.5) / 100 AS valid_pct
FROM (FROM processed_history UNION ALL BY NAME FROM quarantine_history)
GROUP BY 1 ORDER BY 1 DESC
