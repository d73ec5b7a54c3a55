-- Records per second of each run.
-- uses: distinct_run_events
SELECT run_id, min(job_name) AS job_name,
    min(event_time) FILTER (event_kind = 'started') AS started_at,
    max(event_time) FILTER (event_kind = 'terminated') AS ended_at,
    coalesce(sum(num_input_rows) FILTER (event_kind = 'progress'), 0)::BIGINT AS input_rows,
    epoch_us(ended_at) // 1000 - epoch_us(started_at) // 1000 AS elapsed_ms,
    if(elapsed_ms > 0, input_rows::HUGEINT * 1000 // elapsed_ms, NULL)::BIGINT AS records_per_second
FROM distinct_run_events
GROUP BY run_id
