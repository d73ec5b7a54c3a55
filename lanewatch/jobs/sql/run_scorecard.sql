-- Throughput beside exact latency percentiles.
-- uses: throughput_report, record_latency
SELECT run_id, job_name, input_rows, records_per_second,
    coalesce(records, 0) AS output_records, coalesce(len(sorted), 0) AS num_records,
    sorted[(50 * len(sorted) + 99) // 100] AS latency_50,
    sorted[(95 * len(sorted) + 99) // 100] AS latency_95,
    sorted[(99 * len(sorted) + 99) // 100] AS latency_99,
    list_avg(sorted) AS latency_avg, sorted[-1] AS latency_max
FROM throughput_report FULL JOIN (
    SELECT run_id, count(*) AS records,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS sorted
    FROM record_latency
    WHERE run_id IS NOT NULL
    GROUP BY run_id
) USING (run_id)
