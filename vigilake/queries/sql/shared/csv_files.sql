-- Every upload with its header, the line number of that, and its status.
WITH heads AS (
    SELECT file_id, min(line_no) AS header_no, count(*) - 1 AS records,
        [lower(name) FOR name IN arg_min(cells, line_no)] AS header
    FROM {csv_lines} WHERE cells IS NOT NULL GROUP BY file_id
), faults AS (
    SELECT *, ['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date'] AS fields,
        [field FOR field IN fields IF len([name FOR name IN header IF name = field]) = 0] AS missing,
        [field FOR field IN fields IF len([name FOR name IN header IF name = field]) > 1] AS repeated
    FROM heads
)
SELECT file_id, object_key, landed_at, header, header_no, missing, repeated,
    CASE WHEN NOT starts_with(object_key, 'raw/adverse_events/') THEN 'ignored'
        WHEN coalesce(records, 0) = 0 THEN 'empty'
        WHEN len(missing) + len(repeated) > 0 THEN 'bad_header'
        ELSE 'usable' END AS status
FROM raw_files LEFT JOIN faults USING (file_id)
