-- Logged damage against lost health.
-- Unicode's upper case of ß is SS, which DuckDB's upper() doesn't give by itself.
-- uses: combat_events, hero_history
WITH logged AS (
    SELECT game,
        concat('DOTA_HERO_', upper(
            array_to_string(string_split(replace(target, 'ß', 'ss'), '_')[4:], '')
        )) AS hero_key,
        sum(amount) AS damage
    FROM combat_events
    WHERE combat_type = 'damage' AND amount IS NOT NULL AND starts_with(target, 'npc_dota_hero')
    GROUP BY ALL
), lost AS (
    SELECT game, hero_key, sum(health_before::BIGINT - health)::BIGINT AS loss
    FROM hero_history
    WHERE health < health_before
    GROUP BY ALL
)
SELECT game, hero_key, coalesce(damage, 0) AS damage_logged, coalesce(loss, 0) AS health_lost,
    damage_logged - health_lost AS difference,
    CASE
        WHEN loss IS NULL THEN 'log_only'
        WHEN damage IS NULL THEN 'health_only'
        WHEN abs(difference) <= 0.5 THEN 'agree'
        ELSE 'differ'
    END AS status
FROM logged FULL JOIN lost USING (game, hero_key)
