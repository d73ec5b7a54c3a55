-- Each result record's delay from event to write.
-- uses: result_fields
SELECT seq, run_id, make_timestamp(epoch_us(record_time)) AS record_time, event_time,
    epoch_us(record_time) // 1000 - epoch_us(event_time) // 1000 AS latency_ms
FROM output_feed LEFT JOIN (
    SELECT seq, make_timestamp(epoch_us(TRY_CAST(text AS TIMESTAMPTZ))) AS event_time
    FROM result_fields
    WHERE field = 'eventTime'
        AND regexp_full_match(
            text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
        )
) USING (seq)
