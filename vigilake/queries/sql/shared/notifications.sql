-- Each notification once, with its action and the key that it names.
WITH notices AS (
    SELECT event_id, event_time, if(json_valid(payload), payload, NULL) AS body, count(*) AS deliveries
    FROM trigger_events GROUP BY ALL
)
SELECT event_id, event_time, deliveries, (body ->> '$.detail.object.key') AS object_key,
    CASE WHEN (body ->> 'source') = 'aws.s3' AND (body ->> 'detail-type') = 'Object Created'
            AND (body ->> '$.detail.bucket.name') = 'ae-raw-zone' AND starts_with(object_key, 'raw/adverse_events/')
            THEN 'start_ingest'
        WHEN (body ->> 'source') = 'aws.glue' AND (body ->> 'detail-type') = 'Glue Job State Change'
            AND (body ->> '$.detail.jobName') = 'ae-ingest' AND (body ->> '$.detail.state') = 'SUCCEEDED'
            THEN 'refresh_catalog'
        ELSE 'ignore' END AS action
FROM notices
