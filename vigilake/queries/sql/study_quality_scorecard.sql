WITH reasons AS (
    SELECT study_id, strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS ingestion_month, validation_error,
        count(*) - count(validation_error) AS valid, count(validation_error) AS invalid
    FROM (FROM processed_history UNION ALL BY NAME FROM quarantine_history) GROUP BY 1, 2, 3
)
SELECT study_id, ingestion_month, sum(valid)::BIGINT AS valid_records, sum(invalid)::BIGINT AS invalid_records,
    floor(10000 * valid_records / (valid_records + invalid_records) + 0.5) / 100 AS valid_pct,
    first(validation_error ORDER BY invalid DESC, validation_error) AS top_error
FROM reasons GROUP BY 1, 2
