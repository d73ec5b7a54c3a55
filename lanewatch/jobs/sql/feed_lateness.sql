-- How far records are behind the newest one before them.
-- uses: feed_records
SELECT feed, record_time::DATE AS record_day, count(*) AS records,
    count(*) FILTER (late_ms > 0) AS late, count(*) FILTER (late_ms > 10000) AS over_10s,
    count(*) FILTER (late_ms > 120000) AS over_2min, max(late_ms) AS max_late_ms
FROM (
    SELECT *, greatest(
        epoch_us(max(record_time) OVER earlier) // 1000 - epoch_us(record_time) // 1000, 0
    ) AS late_ms
    FROM feed_records
    WHERE feed <> 'output'
    WINDOW earlier AS (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
