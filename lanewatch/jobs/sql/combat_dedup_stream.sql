-- The first copy of every combat record.
SELECT make_timestamp(epoch_us(record_time)) AS record_time, payload, min(seq) AS seq
FROM combat_feed
WHERE payload IS NOT NULL
GROUP BY ALL
