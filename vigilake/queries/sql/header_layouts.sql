SELECT if(regexp_matches(text, 'subject_id|study_id|adverse_event|severity|onset_date|report_date'), text, NULL) AS layout,
    status, count(*) AS file_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM (SELECT *, array_to_string([coalesce(name, '') FOR name IN header], ',') AS text FROM {csv_files})
WHERE status IN ('usable', 'bad_header') GROUP BY 1, 2
