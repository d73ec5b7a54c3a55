-- Every hero record, split into tokens.
SELECT seq, payload, tokens, make_timestamp(epoch_us(record_time)) AS event_time,
    tokens[1] AS action, tokens[3] AS name,
    CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+')
        THEN TRY_CAST(tokens[2] AS BIGINT)
    END AS game
FROM (SELECT *, string_split(rtrim(payload, '/'), '/') AS tokens FROM hero_feed)
