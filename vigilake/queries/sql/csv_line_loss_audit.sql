SELECT file_id, count(cells) AS records, count(*) - count(cells) AS skipped_lines,
    count(*) FILTER (len(cells) < len(header)) AS short_records,
    count(*) FILTER (len(cells) > len(header)) AS long_records,
    sum(list_count(cells[len(header) + 1:]))::BIGINT AS dropped_values
FROM {csv_files} JOIN {csv_lines} USING (file_id)
WHERE status = 'usable' AND line_no > header_no
GROUP BY file_id
