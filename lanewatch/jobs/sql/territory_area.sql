-- The signed trapezoids under a hull's edges add up to its area.
-- uses: territory_edges
SELECT seq, game, team_number, event_time,
    coalesce(sum((from_x - to_x) * (from_y + to_y) / 2), 0) AS area
FROM team_positions_by_game LEFT JOIN territory_edges USING (seq)
GROUP BY ALL
