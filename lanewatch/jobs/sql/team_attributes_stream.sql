-- The attributes of team 2's snapshots.
-- uses: hero_snapshots
SELECT seq, game, name, strength, agility, intellect, event_time
FROM hero_snapshots
WHERE team_number = 2
