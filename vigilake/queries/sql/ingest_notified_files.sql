WITH runs AS (
    SELECT event_id, file_id, status
    FROM {notifications} AS notice
    LEFT JOIN {csv_files} AS upload ON upload.object_key = notice.object_key AND landed_at <= event_time
    WHERE action = 'start_ingest'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT event_id, file_id, if(status IN ('usable', 'empty'), 'SUCCEEDED', 'FAILED') AS run_state,
    coalesce(valid_records, 0) AS valid_records, coalesce(invalid_records, 0) AS invalid_records
FROM runs LEFT JOIN {csv_counts} USING (file_id)
