-- What the live job publishes in all.
-- uses: team_positions_by_game
SELECT * FROM team_positions_by_game
