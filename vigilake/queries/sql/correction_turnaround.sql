WITH stays AS (
    SELECT record, study_id, (min(ingestion_timestamp) AT TIME ZONE 'UTC')::DATE AS first_day
    FROM {with_record:quarantine_history} GROUP BY 1, 2
), fixes AS (
    SELECT record, (min(corrected_at) AT TIME ZONE 'UTC')::DATE AS fixed_day FROM {with_record:quarantine_corrections}
    WHERE field_name IN ('subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date') GROUP BY 1
), waits AS (
    SELECT study_id, count(*) AS corrected_records, list_sort(list(greatest(fixed_day - first_day, 0))) AS days
    FROM stays JOIN fixes USING (record) GROUP BY study_id
)
SELECT study_id, corrected_records, list_avg(days) AS mean_days,
    days[ceil(corrected_records / 2)::BIGINT] AS median_days, days[ceil(9 * corrected_records / 10)::BIGINT] AS p90_days,
    days[corrected_records] AS max_days
FROM waits
