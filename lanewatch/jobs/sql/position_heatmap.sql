-- Time spent alive per side and tile.
-- uses: hero_history
SELECT *, dwell_ms / sum(dwell_ms) OVER (PARTITION BY team_number) AS share
FROM (
    SELECT team_number, floor(x / 512)::BIGINT AS tile_x, floor(y / 512)::BIGINT AS tile_y,
        sum(lasts_ms)::BIGINT AS dwell_ms, count(DISTINCT game) AS games
    FROM (
        SELECT *, epoch_us(next_time) // 1000 - epoch_us(event_time) // 1000 AS lasts_ms
        FROM hero_history
    )
    WHERE life_state = 0 AND lasts_ms BETWEEN 1 AND 120000
    GROUP BY ALL
)
