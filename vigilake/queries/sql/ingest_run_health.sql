SELECT (started_at AT TIME ZONE 'UTC')::DATE AS run_day, count(*) AS runs,
    count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
    count(*) FILTER (run_state NOT IN ('SUCCEEDED', 'RUNNING')) AS failed,
    count(*) FILTER (run_state = 'RUNNING') AS running,
    floor(10000 * succeeded / nullif(succeeded + failed, 0) + 0.5) / 100 AS success_pct,
    sum(micros)::DOUBLE / count(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM job_runs) GROUP BY 1
