-- Runs of snapshots with one level.
-- uses: hero_history
SELECT first_seq, game, name, level, valid_from,
    lead(valid_from) OVER (PARTITION BY game, name ORDER BY run) AS valid_to, xp_at_start, snapshots
FROM (
    SELECT game, name, level, run, first(seq ORDER BY event_time, seq) AS first_seq,
        min(event_time) AS valid_from, first(xp ORDER BY event_time, seq) AS xp_at_start,
        count(*) AS snapshots
    FROM (
        SELECT *, count(*) FILTER (level IS DISTINCT FROM level_before) OVER hero AS run
        FROM hero_history
        WINDOW hero AS (PARTITION BY game, name ORDER BY event_time, seq)
    )
    GROUP BY ALL
)
