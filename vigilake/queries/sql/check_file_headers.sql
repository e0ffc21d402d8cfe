SELECT file_id, status,
    CASE WHEN status = 'bad_header' THEN nullif(array_to_string(missing, ','), '') END AS missing_columns,
    CASE WHEN status = 'bad_header' THEN nullif(array_to_string(repeated, ','), '') END AS repeated_columns
FROM {csv_files}
