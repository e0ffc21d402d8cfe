WITH cases AS (
    SELECT study_id, adverse_event,
        (SELECT (max(ingestion_timestamp) AT TIME ZONE 'UTC')::DATE FROM processed_history)
            - (min(ingestion_timestamp) AT TIME ZONE 'UTC')::DATE < 90 AS recent
    FROM processed_history GROUP BY subject_id, study_id, adverse_event, onset_date
), counts AS (
    SELECT study_id, adverse_event, count(*) FILTER (recent) AS recent_cases, count(*) FILTER (NOT recent) AS earlier_cases
    FROM cases GROUP BY 1, 2
)
SELECT *, earlier_cases * (sum(recent_cases) OVER study / nullif(sum(earlier_cases) OVER study, 0)) AS expected_cases,
    round(log2((recent_cases + 0.5) / (expected_cases + 0.5)), 3) + 0.0 AS information_component,
    log2((recent_cases + 0.5) / (expected_cases + 0.5))
        > 3.3 / sqrt(recent_cases + 0.5) + 2 / pow(recent_cases + 0.5, 1.5) AS signal
FROM counts WINDOW study AS (PARTITION BY study_id)
QUALIFY recent_cases >= 3 AND expected_cases IS NOT NULL
