WITH lags AS (
    SELECT study_id, severity, count(*) AS event_count, list(lag ORDER BY lag) AS days
    FROM {validated:processed_history} WHERE lag IS NOT NULL GROUP BY study_id, severity
)
SELECT study_id, severity, event_count, list_avg(days) AS mean_days,
    days[ceil(event_count / 2)::BIGINT] AS median_days, days[ceil(9 * event_count / 10)::BIGINT] AS p90_days,
    days[event_count] AS max_days
FROM lags
