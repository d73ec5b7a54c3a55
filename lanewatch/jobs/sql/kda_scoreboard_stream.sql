-- Kills, deaths and assists per game and hero.
-- uses: kill_credits
SELECT game, hero_key, count(*) FILTER (part = 'killer') AS kills,
    count(*) FILTER (part = 'victim') AS deaths, count(*) FILTER (part = 'helper') AS assists,
    (kills + assists) / greatest(deaths, 1) AS kda
FROM (
    SELECT death_seq, game, victim_key AS hero_key, 'victim' AS part FROM kill_credits
    UNION
    SELECT death_seq, game, attacker_key, if(attacker_key = killer_key, 'killer', 'helper')
    FROM death_candidates JOIN kill_credits USING (death_seq, game)
    WHERE attacker_key IS NOT NULL
)
GROUP BY game, hero_key
