SELECT * FROM processed_history WHERE severity = 'LIFE_THREATENING' ORDER BY onset_date
