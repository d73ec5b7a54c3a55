-- Run events without their repeats.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM run_events
