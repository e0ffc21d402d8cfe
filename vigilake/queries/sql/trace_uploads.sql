WITH uploads AS (
    SELECT file_id, object_key, landed_at,
        coalesce(lead(landed_at) OVER (PARTITION BY object_key ORDER BY landed_at, file_id), 'infinity') AS replaced_at
    FROM raw_files WHERE starts_with(object_key, 'raw/adverse_events/')
), steps AS (
    SELECT object_key, event_time AS began, event_id FROM {notifications} WHERE action = 'start_ingest'
    UNION ALL BY NAME SELECT *, started_at AS began FROM job_runs
)
SELECT file_id, uploads.object_key, landed_at, count(event_id) AS notifications, count(run_id) AS runs,
    min(ended_at) FILTER (run_state = 'SUCCEEDED') AS ingested_at,
    CASE WHEN bool_or(run_state = 'SUCCEEDED') THEN 'ingested' WHEN bool_or(run_state = 'RUNNING') THEN 'running'
        WHEN runs > 0 THEN 'failed' WHEN notifications > 0 THEN 'notified' ELSE 'landed' END AS stage
FROM uploads LEFT JOIN steps ON steps.object_key = uploads.object_key AND began >= landed_at AND began < replaced_at
GROUP BY 1, 2, 3
