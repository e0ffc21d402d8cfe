SELECT study_id, count(*) AS record_count,
    first(study_id) OVER (alike ORDER BY count(*) DESC, study_id) AS preferred_study_id,
    count(*) OVER alike AS lookalikes
FROM processed_history GROUP BY study_id
WINDOW alike AS (PARTITION BY ltrim(lower(regexp_replace(study_id, '[^\pL\pN]', '', 'g')), '0'))
QUALIFY lookalikes > 1
