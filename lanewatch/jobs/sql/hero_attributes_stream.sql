-- Level, health and experience of every snapshot.
-- uses: hero_snapshots
SELECT seq, game, name, level, health, xp, event_time FROM hero_snapshots
