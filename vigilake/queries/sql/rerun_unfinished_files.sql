WITH latest AS (
    SELECT file_id, object_key, landed_at FROM raw_files WHERE starts_with(object_key, 'raw/adverse_events/')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) = 1
), unfinished AS (
    SELECT file_id, latest.object_key, count(run_id) AS attempts,
        last(run_state ORDER BY started_at, run_id) AS last_state
    FROM latest LEFT JOIN job_runs ON job_runs.object_key = latest.object_key AND started_at >= landed_at
    GROUP BY 1, 2 HAVING count(*) FILTER (run_state IN ('SUCCEEDED', 'RUNNING')) = 0
)
SELECT unfinished.*, coalesce(valid_records, 0) AS valid_records, coalesce(invalid_records, 0) AS invalid_records
FROM unfinished LEFT JOIN {csv_counts} USING (file_id)
