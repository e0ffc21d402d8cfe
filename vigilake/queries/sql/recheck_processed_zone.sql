WITH rechecked AS (
    SELECT * EXCLUDE (lag, validation_error), concat_ws(', ', validation_error,
        CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
            AND try_cast(report_date AS DATE) > (ingestion_timestamp AT TIME ZONE 'UTC')::DATE
        THEN 'report_date ''' || report_date || ''' is in the future' END) AS validation_error
    FROM {validated:processed_history}
)
SELECT * FROM rechecked WHERE validation_error <> ''
