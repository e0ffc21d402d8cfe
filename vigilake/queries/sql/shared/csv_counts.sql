-- The valid and invalid records of each usable upload.
WITH records AS {csv_records}
SELECT file_id, count(*) - count(validation_error) AS valid_records, count(validation_error) AS invalid_records
FROM {validated:records} GROUP BY file_id
