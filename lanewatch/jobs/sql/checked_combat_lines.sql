-- Every combat record with the reason why it is invalid, if it is.
SELECT seq, payload, tokens, make_timestamp(epoch_us(record_time)) AS combat_time,
    CASE WHEN regexp_full_match(tokens[1], '[+-]?[0-9]+')
        THEN TRY_CAST(tokens[1] AS BIGINT)
    END AS game,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN len(tokens) < 5 THEN 'too_short'
        WHEN game IS NULL THEN 'bad_game'
    END AS reason
FROM (SELECT *, string_split(rtrim(payload, '/'), '/') AS tokens FROM combat_feed)
