SELECT rule, field_name, count(*) FILTER (failed) AS failed_records,
    count(*) FILTER (failed AND failures = 1) AS sole_failures
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY file_id, line_no) AS failures FROM {checks})
GROUP BY ALL
