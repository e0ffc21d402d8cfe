WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY study_id, subject_id, onset_date, report_date, adverse_event, severity) AS id
    FROM (SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM processed_history)
), links AS (
    SELECT a.id, b.id AS other FROM records AS a JOIN records AS b USING (study_id, subject_id)
    WHERE (a.adverse_event <> b.adverse_event)::INTEGER + (a.severity <> b.severity)::INTEGER
        + (a.onset_date <> b.onset_date)::INTEGER + (a.report_date <> b.report_date)::INTEGER = 1
), reach AS (
    FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT records.* EXCLUDE (id),
    dense_rank() OVER (PARTITION BY study_id, subject_id ORDER BY smallest)::INTEGER AS cluster_no, cluster_size
FROM records JOIN (SELECT id, min(other) AS smallest, count(*) AS cluster_size FROM reach GROUP BY id) USING (id)
