-- Missing offsets per feed and shard.
-- uses: feed_records
SELECT feed, shard, shard_offset + 1 AS first_missing,
    lead(shard_offset) OVER offsets - 1 AS last_missing,
    lead(shard_offset) OVER offsets - 1 - shard_offset AS missing,
    record_time AS time_before, lead(record_time) OVER offsets AS time_after
FROM (SELECT feed, shard, shard_offset, min(record_time) AS record_time FROM feed_records GROUP BY ALL)
WINDOW offsets AS (PARTITION BY feed, shard ORDER BY shard_offset)
QUALIFY missing > 0
