-- Each hero of each game, its last team and whether that won.
-- uses: hero_snapshots
SELECT game, name, team_number, team_number = winner_team AS won
FROM (
    SELECT game, name, last(team_number ORDER BY event_time, seq) AS team_number
    FROM hero_snapshots
    GROUP BY ALL
) LEFT JOIN (SELECT DISTINCT * FROM match_outcomes WHERE winner_team IN (2, 3)) USING (game)
