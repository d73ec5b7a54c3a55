-- The five positions of each row as five rows.
-- uses: team_positions_by_game
SELECT seq, game, team_number, unnest([x1, x2, x3, x4, x5]) AS x, unnest([y1, y2, y3, y4, y5]) AS y
FROM team_positions_by_game
