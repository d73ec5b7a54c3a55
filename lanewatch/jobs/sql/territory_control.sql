-- Time-weighted territory per team.
-- uses: territory_area
SELECT game, team_number, sum(held_ms)::BIGINT AS held_ms,
    sum(area * held_ms) / nullif(sum(held_ms), 0) AS mean_area,
    max(area) AS peak_area, arg_max(area, event_time) AS final_area
FROM (
    SELECT *, coalesce(
        epoch_us(lead(event_time) OVER team) // 1000 - epoch_us(event_time) // 1000, 0
    ) AS held_ms
    FROM (
        SELECT game, team_number, event_time, arg_max(area, seq) AS area
        FROM territory_area
        GROUP BY ALL
    )
    WINDOW team AS (PARTITION BY game, team_number ORDER BY event_time)
)
GROUP BY ALL
