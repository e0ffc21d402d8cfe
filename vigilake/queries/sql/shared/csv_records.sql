-- The records of the usable uploads.
SELECT file_id, landed_at,
    cells[list_position(header, 'subject_id')] AS subject_id,
    cells[list_position(header, 'study_id')] AS study_id,
    cells[list_position(header, 'adverse_event')] AS adverse_event,
    cells[list_position(header, 'severity')] AS severity,
    cells[list_position(header, 'onset_date')] AS onset_date,
    cells[list_position(header, 'report_date')] AS report_date
FROM {csv_files} JOIN {csv_lines} USING (file_id)
WHERE status = 'usable' AND line_no > header_no AND cells IS NOT NULL
