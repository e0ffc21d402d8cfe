WITH quarantined AS (
    SELECT old.study_id, mended.study_id AS released_to
    FROM {with_record:quarantine_history} AS old
    LEFT JOIN {corrected_records} AS mended ON mended.record = old.record AND mended.validation_error IS NULL
), stored AS (
    SELECT 'processed' AS zone, study_id, true AS at_first, true AS at_last FROM processed_history
    UNION ALL SELECT 'quarantine', study_id, true, released_to IS NULL FROM quarantined
    UNION ALL SELECT 'processed', released_to, false, true FROM quarantined WHERE released_to IS NOT NULL
)
SELECT zone, study_id, count(*) FILTER (at_first) AS rows_before, count(*) FILTER (at_last) AS rows_after
FROM stored GROUP BY zone, study_id
