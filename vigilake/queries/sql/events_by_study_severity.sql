SELECT study_id, severity, count(*) AS event_count FROM processed_history GROUP BY ALL ORDER BY 1, 3 DESC, 2
