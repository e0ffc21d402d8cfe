WITH counts AS (
    SELECT study_id, adverse_event, count(DISTINCT [subject_id, onset_date]) AS case_count
    FROM processed_history GROUP BY ALL
), totals AS (
    SELECT *, sum(case_count) OVER (PARTITION BY study_id)::BIGINT AS study_cases,
        sum(case_count) OVER (PARTITION BY adverse_event)::BIGINT - case_count AS other_case_count,
        sum(case_count) OVER ()::BIGINT - study_cases AS other_cases
    FROM counts
)
SELECT *, (case_count / study_cases) / (nullif(other_case_count, 0) / other_cases) AS reporting_ratio
FROM totals WHERE case_count >= 3
