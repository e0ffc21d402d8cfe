WITH cut_off AS (SELECT max(ingestion_timestamp) AS instant FROM quarantine_history),
touched AS (SELECT record FROM {with_record:quarantine_corrections} WHERE corrected_at <= (FROM cut_off)),
aged AS (
    SELECT study_id, CASE WHEN record NOT IN (FROM touched)
        THEN ((FROM cut_off) AT TIME ZONE 'UTC')::DATE - (ingestion_timestamp AT TIME ZONE 'UTC')::DATE END AS age
    FROM {with_record:quarantine_history}
)
SELECT study_id, count(*) AS quarantined_rows, count(*) FILTER (age <= 30) AS open_to_30,
    count(*) FILTER (age BETWEEN 31 AND 90) AS open_31_to_90, count(*) FILTER (age > 90) AS open_over_90,
    max(age) AS oldest_open_days
FROM aged GROUP BY study_id
