SELECT * FROM processed_history WHERE study_id = 'TRL-KV204'
