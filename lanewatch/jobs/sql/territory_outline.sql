-- The points on a hull's edges: those on rightward edges in ascending order, then the rest back.
-- uses: territory_edges
WITH boundary AS (
    SELECT seq, game, team_number, x, y,
        coalesce(bool_or(from_x < to_x OR from_x = to_x AND from_y < to_y), true) AS outward
    FROM team_points LEFT JOIN territory_edges USING (seq)
    WHERE from_x IS NULL OR (to_x - from_x) * (y - from_y) = (to_y - from_y) * (x - from_x)
    GROUP BY ALL
)
SELECT seq,
    (row_number() OVER (
        PARTITION BY seq ORDER BY NOT outward, if(outward, x, -x), if(outward, y, -y)
    ))::INTEGER AS vertex_no,
    game, team_number, x, y
FROM boundary
