SELECT file_id, min(landed_at) AS landed_at, count(*) AS total_records,
    count(*) - count(validation_error) AS valid_records, count(validation_error) AS invalid_records
FROM {validated:raw_adverse_events} GROUP BY file_id
