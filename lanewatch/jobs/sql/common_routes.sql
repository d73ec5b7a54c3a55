-- Common routes, by listing every stretch of every life's path.
-- uses: hero_history
WITH alive AS (
    SELECT game, name, event_time, seq,
        concat(floor(x / 4096)::BIGINT, ',', floor(y / 4096)::BIGINT) AS region,
        count(*) FILTER (life_state_before IS DISTINCT FROM 0)
            OVER (PARTITION BY game, name ORDER BY event_time, seq) AS life
    FROM hero_history
    WHERE life_state = 0
), entries AS (
    SELECT game, name, life, event_time, arg_max(region, seq) AS entered
    FROM alive
    GROUP BY game, name, life, event_time
    QUALIFY entered IS DISTINCT FROM
        lag(entered) OVER (PARTITION BY game, name, life ORDER BY event_time)
), paths AS (
    SELECT game, name, life, list(entered ORDER BY event_time) AS path FROM entries GROUP BY ALL
), stretches AS (
    SELECT *, unnest(range(2, len(path) - start + 2)) AS regions
    FROM (SELECT *, unnest(range(1, len(path))) AS start FROM paths)
)
SELECT array_to_string(path[start:start + regions - 1], '>') AS route, regions::INTEGER AS regions,
    count(DISTINCT (game, name, life)) AS lives, count(DISTINCT game) AS games,
    lives / (SELECT count(*) FROM paths) AS share
FROM stretches
GROUP BY 1, 2
HAVING lives >= 5 AND lives * 1000 >= (SELECT count(*) FROM paths)
