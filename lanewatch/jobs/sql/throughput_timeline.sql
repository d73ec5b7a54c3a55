-- Duration and rate of each batch.
-- uses: distinct_run_events
SELECT *, input_rows::DOUBLE * 1000 / nullif(batch_ms, 0) AS rows_per_second,
    coalesce(batch_ms > 3 * median(batch_ms) OVER (PARTITION BY run_id), false) AS stalled
FROM (
    SELECT *, (sum(coalesce(input_rows, 0)) OVER run)::BIGINT AS rows_so_far,
        epoch_us(lead(batch_time) OVER run) // 1000 - epoch_us(batch_time) // 1000 AS batch_ms
    FROM (
        SELECT run_id, event_time AS batch_time, sum(num_input_rows)::BIGINT AS input_rows
        FROM distinct_run_events
        WHERE event_kind = 'progress'
        GROUP BY ALL
    )
    WINDOW run AS (PARTITION BY run_id ORDER BY batch_time)
)
