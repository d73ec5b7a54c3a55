-- The least-squares line of batch duration on batch size.
-- uses: throughput_timeline, throughput_report
SELECT job_name, count(*) AS batches,
    if(count(DISTINCT input_rows) > 1, regr_intercept(batch_ms, input_rows), NULL) AS fixed_ms,
    if(count(DISTINCT input_rows) > 1, regr_slope(batch_ms, input_rows), NULL) AS ms_per_row,
    if(
        count(DISTINCT input_rows) > 1 AND count(DISTINCT batch_ms) > 1,
        regr_r2(batch_ms, input_rows),
        NULL
    ) AS r_squared
FROM throughput_timeline JOIN (SELECT run_id, job_name FROM throughput_report) USING (run_id)
WHERE job_name IS NOT NULL AND input_rows IS NOT NULL AND batch_ms IS NOT NULL AND NOT stalled
GROUP BY job_name
