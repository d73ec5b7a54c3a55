-- What the live job publishes in all.
-- uses: team_levels_backfill
SELECT * EXCLUDE (members) FROM team_levels_backfill
