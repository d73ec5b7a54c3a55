-- The top three attackers of each sliding window and game.
-- uses: windowed_hits
SELECT game, window_start,
    (row_number() OVER (rivals ORDER BY damage_total DESC, attacker_key))::INTEGER AS place,
    attacker_key, damage_total,
    if(sum(damage_total) OVER rivals > 0, damage_total / sum(damage_total) OVER rivals, NULL) AS share
FROM (
    SELECT game, window_start, attacker_key, sum(amount) AS damage_total
    FROM windowed_hits
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY game, window_start)
QUALIFY place <= 3
