-- The valid combat records.
-- uses: checked_combat_lines
SELECT seq, game, tokens[2] AS combat_type, tokens[3] AS attacker, tokens[4] AS target,
    CASE WHEN regexp_full_match(tokens[5], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(tokens[5] AS DOUBLE)) THEN TRY_CAST(tokens[5] AS DOUBLE) END AS amount,
    combat_time
FROM checked_combat_lines
WHERE reason IS NULL
