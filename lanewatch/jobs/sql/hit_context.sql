-- Each hit with the states of both parties strictly before it.
-- uses: hero_hits, hero_history
WITH states AS (
    SELECT * FROM hero_history
    QUALIFY row_number() OVER (PARTITION BY game, hero_key, event_time ORDER BY seq DESC) = 1
)
SELECT hit.seq, hit.game, attacker_key, target_key, amount, combat_time,
    a.level AS attacker_level, a.health AS attacker_health, a.team_number AS attacker_team,
    t.level AS target_level, t.health AS target_health, t.team_number AS target_team,
    sqrt((a.x - t.x) ** 2 + (a.y - t.y) ** 2) AS distance
FROM hero_hits AS hit
    ASOF LEFT JOIN states AS a
        ON hit.game = a.game AND attacker_key = a.hero_key AND combat_time > a.event_time
    ASOF LEFT JOIN states AS t
        ON hit.game = t.game AND target_key = t.hero_key AND combat_time > t.event_time
