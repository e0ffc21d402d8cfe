WITH days AS (
    SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day, count(*) AS total_records,
        count(validation_error) AS invalid_records
    FROM {validated:raw_adverse_events} GROUP BY 1
)
SELECT *, invalid_records / total_records AS invalid_share,
    sum(invalid_records) OVER earlier / sum(total_records) OVER earlier AS baseline_share,
    coalesce(invalid_records * sum(total_records) OVER earlier
        > 2 * total_records * sum(invalid_records) OVER earlier, false) AS alert
FROM days
WINDOW earlier AS (ORDER BY landed_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
