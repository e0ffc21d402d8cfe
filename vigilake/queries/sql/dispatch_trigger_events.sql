SELECT event_id, action, CASE WHEN action = 'start_ingest' THEN 's3://ae-raw-zone/' || object_key END AS input_path,
    deliveries
FROM {notifications}
