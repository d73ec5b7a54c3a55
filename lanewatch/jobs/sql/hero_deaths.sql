-- The snapshots that end a life.
-- uses: hero_history
SELECT * FROM hero_history WHERE life_state_before = 0 AND life_state <> 0
