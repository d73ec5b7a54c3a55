-- The finished stretches of hero-on-hero damage.
-- uses: hero_hits
WITH hits AS (
    SELECT *, combat_time > lag(combat_time) OVER (PARTITION BY game ORDER BY combat_time)
        + INTERVAL 15 SECOND AS after_pause
    FROM hero_hits
    WHERE on_other_hero
)
SELECT game, min(combat_time) AS fight_start, max(combat_time) AS fight_end, count(*) AS hits,
    len(list_distinct(list(attacker_key) || list(target_key))) AS heroes, sum(amount) AS damage_total
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY game ORDER BY combat_time) AS fight
    FROM hits
)
GROUP BY game, fight
HAVING fight_end + INTERVAL 135 SECOND <= (SELECT max(combat_time) FROM hits)
