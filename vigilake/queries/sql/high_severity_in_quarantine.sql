SELECT study_id, count(*) - count(validation_error) AS accepted_high, count(validation_error) AS quarantined_high,
    count(validation_error) / count(*) AS hidden_share
FROM (FROM processed_history UNION ALL BY NAME FROM quarantine_history)
WHERE upper(regexp_replace(severity, '[^A-Za-z]', '', 'g')) IN ('SEVERE', 'LIFETHREATENING')
GROUP BY study_id
