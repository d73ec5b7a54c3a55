-- The records of all three feeds.
SELECT feed, seq, shard, shard_offset, make_timestamp(epoch_us(record_time)) AS record_time
FROM (
    SELECT 'hero' AS feed, * FROM hero_feed
    UNION ALL BY NAME SELECT 'combat' AS feed, * FROM combat_feed
    UNION ALL BY NAME SELECT 'output' AS feed, * FROM output_feed
)
