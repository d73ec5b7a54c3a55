-- Damage per point of health gained.
-- uses: hit_gain_pairs
SELECT game, attacker_key, combat_time AS event_time, amount,
    sum(hp_change)::BIGINT AS hp_gain_total, amount / sum(hp_change) AS attack_efficiency
FROM hit_gain_pairs
GROUP BY game, attacker_key, combat_time, amount
