-- The world position of every snapshot.
-- uses: hero_history
SELECT seq, game, name, x::FLOAT AS world_x, y::FLOAT AS world_y, event_time FROM hero_history
