-- Each hit with its attacker's gains of the five minutes before.
-- uses: hero_hits, health_gains
SELECT hit.seq AS hit_seq, gain.seq AS gain_seq, hit.game, attacker_key, amount, combat_time,
    hp_change, event_time AS gain_time
FROM hero_hits AS hit JOIN health_gains AS gain
    ON hit.game = gain.game AND attacker_key = hero_key
    AND combat_time BETWEEN event_time AND event_time + INTERVAL 5 MINUTE
