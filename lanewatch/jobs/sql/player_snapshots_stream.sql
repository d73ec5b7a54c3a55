-- The snapshots of player 0.
-- uses: hero_snapshots
SELECT * FROM hero_snapshots WHERE player_id = 0
