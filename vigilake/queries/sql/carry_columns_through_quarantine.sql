WITH delivered AS {validated:raw_adverse_events}, quarantined AS (
    SELECT * FROM quarantine_history
    UNION ALL BY NAME SELECT * EXCLUDE (lag) FROM delivered WHERE validation_error IS NOT NULL
), stored AS (
    SELECT study_id, NULL AS outcome, 'processed' AS was_in, 'processed' AS is_in FROM processed_history
    UNION ALL SELECT study_id, outcome, 'processed', 'processed' FROM delivered WHERE validation_error IS NULL
    UNION ALL SELECT study_id, outcome, 'quarantine', if(mended, 'processed', 'quarantine') FROM {repaired:quarantined}
)
SELECT zone, study_id, outcome,
    count(*) FILTER (was_in = zone) AS rows_before, count(*) FILTER (is_in = zone) AS rows_after
FROM (SELECT *, unnest(list_distinct([was_in, is_in])) AS zone FROM stored) GROUP BY ALL
