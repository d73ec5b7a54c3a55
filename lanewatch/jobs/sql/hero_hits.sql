-- Damage dealt by heroes.
-- Unicode's upper case of ß is SS, which DuckDB's upper() doesn't give by itself.
-- uses: combat_events
SELECT seq, game, attacker, target, amount, combat_time,
    concat('DOTA_HERO_', upper(
        array_to_string(string_split(replace(attacker, 'ß', 'ss'), '_')[4:], '')
    )) AS attacker_key,
    CASE WHEN starts_with(target, 'npc_dota_hero')
        THEN concat('DOTA_HERO_', upper(
            array_to_string(string_split(replace(target, 'ß', 'ss'), '_')[4:], '')
        ))
    END AS target_key,
    coalesce(target_key <> attacker_key, false) AS on_other_hero
FROM combat_events
WHERE combat_type = 'damage' AND starts_with(attacker, 'npc_dota_hero')
