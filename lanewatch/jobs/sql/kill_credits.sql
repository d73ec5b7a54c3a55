-- The killer and the number of helpers of each death.
-- uses: death_candidates
SELECT death_seq, game, victim_key, died_at,
    last(hit_seq ORDER BY combat_time, hit_seq) AS hit_seq,
    last(attacker_key ORDER BY combat_time, hit_seq) AS killer_key,
    greatest(count(DISTINCT attacker_key) - 1, 0) AS assists
FROM death_candidates
GROUP BY ALL
