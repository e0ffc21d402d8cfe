SELECT validation_error, count(*) AS record_count FROM quarantine_history GROUP BY ALL ORDER BY 2 DESC, 1
