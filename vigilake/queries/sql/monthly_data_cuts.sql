WITH events AS (
    SELECT *, date_trunc('month', ingestion_timestamp AT TIME ZONE 'UTC') AS ingested FROM processed_history
), cuts AS (
    SELECT study_id, unnest(generate_series(min(ingested), (SELECT max(ingested) FROM events), INTERVAL 1 MONTH)) AS cut
    FROM events GROUP BY study_id
)
SELECT study_id, strftime(cut, '%Y-%m') AS cut_month, count(*) FILTER (ingested = cut) AS new_events,
    count(*) FILTER (ingested = cut AND left(report_date, 7) < strftime(cut, '%Y-%m')) AS late_events,
    count(*) AS cumulative_events, count(DISTINCT subject_id) AS cumulative_subjects
FROM cuts JOIN events USING (study_id) WHERE ingested <= cut GROUP BY study_id, cut
