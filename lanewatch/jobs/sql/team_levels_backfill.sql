-- A team's total level at each change.
-- uses: hero_snapshots
SELECT seq, game, team_number,
    (sum(level::BIGINT - coalesce(remembered, 0)) OVER team)::BIGINT AS total_level,
    count(*) FILTER (remembered IS NULL) OVER team AS members,
    event_time
FROM (
    SELECT *, lag(level) OVER member AS remembered
    FROM hero_snapshots
    WINDOW member AS (PARTITION BY game, team_number, name ORDER BY event_time, seq)
)
WINDOW team AS (PARTITION BY game, team_number ORDER BY event_time, seq)
QUALIFY level <> coalesce(remembered, -1)
