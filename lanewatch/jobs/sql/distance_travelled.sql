-- The steps between a hero's living snapshots.
-- uses: settled_snapshots
SELECT game, name, sum(step) AS distance, max(step) AS longest_step, count(*) FILTER (step > 0) AS moves
FROM (
    SELECT game, name,
        if(
            life_state = 0 AND lag(life_state) OVER hero = 0,
            sqrt((x - lag(x) OVER hero) ** 2 + (y - lag(y) OVER hero) ** 2),
            0
        ) AS step
    FROM settled_snapshots
    WINDOW hero AS (PARTITION BY game, name ORDER BY event_time)
)
GROUP BY ALL
