-- Damage per sliding window, game and attacker.
-- uses: windowed_hits
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, game, attacker,
    count(*) AS hits, sum(amount) AS damage_total, max(combat_time) AS event_time
FROM windowed_hits
GROUP BY ALL
