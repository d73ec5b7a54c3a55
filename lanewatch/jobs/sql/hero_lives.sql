-- Runs of living snapshots, each with the death after it.
-- uses: hero_history
SELECT game, name, life_no::INTEGER AS life_no, min(event_time) AS born_at,
    max(seq) FILTER (life_state <> 0) AS death_seq,
    max(event_time) FILTER (life_state <> 0) AS died_at,
    (last(xp ORDER BY event_time, seq) FILTER (life_state = 0))::BIGINT
        - first(xp ORDER BY event_time, seq) AS xp_gained
FROM (
    SELECT *, count(*) FILTER (life_state_before IS DISTINCT FROM 0) OVER hero AS life_no
    FROM hero_history
    WHERE life_state = 0 OR life_state_before = 0
    WINDOW hero AS (PARTITION BY game, name ORDER BY event_time, seq)
)
GROUP BY ALL
