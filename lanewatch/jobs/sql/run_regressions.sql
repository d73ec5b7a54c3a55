-- Each run against the median of the ten before it.
-- uses: throughput_report
SELECT *, if(baseline > 0, records_per_second / baseline, NULL) AS ratio,
    coalesce(ratio < 0.75, false) AS regressed
FROM (
    SELECT run_id, job_name, started_at, records_per_second,
        median(records_per_second) OVER (
            PARTITION BY job_name ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM throughput_report
    WHERE job_name IS NOT NULL AND records_per_second IS NOT NULL
)
