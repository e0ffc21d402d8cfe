SELECT study_id,
    row_number() OVER (PARTITION BY study_id ORDER BY count(*) DESC, adverse_event)::INTEGER AS event_rank,
    adverse_event, count(*) AS event_count,
    count(*) FILTER (severity IN ('SEVERE', 'LIFE_THREATENING')) AS high_severity_count,
    count(*) / sum(count(*)) OVER (PARTITION BY study_id) AS event_share
FROM processed_history GROUP BY study_id, adverse_event QUALIFY event_rank <= 10
