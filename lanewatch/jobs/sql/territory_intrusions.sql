-- Sightings strictly inside the other team's hull.
-- uses: settled_snapshots, territory_edges
WITH facing AS (
    SELECT seen.*, enemy.seq AS enemy_seq
    FROM settled_snapshots AS seen ASOF LEFT JOIN (
        SELECT game, 5 - team_number AS against, event_time, max(seq) AS seq
        FROM team_positions_by_game
        WHERE team_number IN (2, 3)
        GROUP BY ALL
    ) AS enemy
        ON seen.game = enemy.game AND seen.team_number = against AND seen.event_time >= enemy.event_time
), marked AS (
    SELECT game, name, event_time,
        coalesce(
            bool_and(life_state = 0)
                AND bool_and((to_x - from_x) * (y - from_y) > (to_y - from_y) * (x - from_x)),
            false
        ) AS intrudes
    FROM facing LEFT JOIN territory_edges ON enemy_seq = territory_edges.seq
    GROUP BY ALL
)
SELECT game, name, count(*) AS sightings, count(*) FILTER (intrudes) AS intrusions,
    count(*) FILTER (intrudes AND NOT intruded) AS entries,
    min(event_time) FILTER (intrudes) AS first_entry
FROM (
    SELECT *, lag(intrudes, 1, false) OVER (PARTITION BY game, name ORDER BY event_time) AS intruded
    FROM marked
)
GROUP BY ALL
