-- The numeric measures of every result record.
-- uses: record_latency
SELECT seq, field AS measure, text::DOUBLE AS measure_value, game, hero, event_time
FROM result_fields JOIN record_latency USING (seq) JOIN (
    SELECT seq,
        max(TRY_CAST(text AS BIGINT))
            FILTER (field = 'game' AND regexp_full_match(text, '[+-]?[0-9]+')) AS game,
        arg_min(text, list_position(['name', 'attacker', 'attackerName'], field))
            FILTER (kind = 'VARCHAR') AS hero
    FROM result_fields
    GROUP BY seq
) USING (seq)
WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND field IN (
    'level', 'health', 'xp', 'strength', 'agility', 'intellect', 'worldX', 'worldY',
    'damageTotal', 'attackEfficiency', 'teamNumber', 'totalLevel'
)
