-- Each death with the hero hits on the victim in the 20 seconds before, if any.
-- uses: hero_deaths, hero_hits
SELECT death.seq AS death_seq, death.game, hero_key AS victim_key, event_time AS died_at,
    hit.seq AS hit_seq, attacker_key, combat_time
FROM hero_deaths AS death LEFT JOIN (SELECT * FROM hero_hits WHERE on_other_hero) AS hit
    ON death.game = hit.game AND target_key = hero_key
    AND combat_time BETWEEN event_time - INTERVAL 20 SECOND AND event_time
