-- Damage per hour and attacker.
-- uses: hero_hits
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, attacker, sum(amount) AS damage_total
FROM (SELECT *, date_trunc('hour', combat_time) AS window_start FROM hero_hits)
GROUP BY ALL
