WITH subjects AS (
    SELECT study_id, adverse_event, subject_id,
        max(list_position(['MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING'], severity)) AS worst
    FROM processed_history GROUP BY ALL HAVING worst IS NOT NULL
), studies AS (SELECT study_id, count(DISTINCT subject_id) AS study_subjects FROM subjects GROUP BY study_id)
SELECT study_id, adverse_event, count(*) AS subject_count,
    count(*) FILTER (worst = 1) AS mild_subjects, count(*) FILTER (worst = 2) AS moderate_subjects,
    count(*) FILTER (worst = 3) AS severe_subjects, count(*) FILTER (worst = 4) AS life_threatening_subjects,
    count(*) / study_subjects AS subject_share
FROM subjects JOIN studies USING (study_id) GROUP BY study_id, adverse_event, study_subjects
