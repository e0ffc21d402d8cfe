WITH cell_values AS (
    SELECT file_id, landed_at, unnest(header) AS column_name, unnest(cells) AS cell
    FROM {csv_files} JOIN {csv_lines} USING (file_id)
    WHERE status = 'usable' AND line_no > header_no
)
SELECT column_name, count(DISTINCT file_id) AS file_count, count(cell) AS filled_values,
    min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM cell_values
WHERE column_name NOT IN ('subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date')
GROUP BY column_name
