-- The deliveries whose records are exactly those of an earlier one.
WITH files AS (
    SELECT file_id, min(landed_at) AS landed_at, list(record ORDER BY record) AS records
    FROM {with_record:raw_adverse_events} GROUP BY file_id
)
SELECT file_id, first(file_id) OVER (PARTITION BY records ORDER BY landed_at, file_id) AS original_file_id,
    len(records) AS record_count
FROM files QUALIFY file_id <> original_file_id
