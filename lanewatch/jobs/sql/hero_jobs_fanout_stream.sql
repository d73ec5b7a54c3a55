-- What four sinks hold per game.
-- uses: hero_attributes_stream, team_attributes_stream, player_snapshots_stream, hero_positions_stream
SELECT sink, game, count(*) AS records, min(event_time) AS first_time, max(event_time) AS last_time
FROM (
    SELECT 'hero_attributes' AS sink, game, event_time FROM hero_attributes_stream
    UNION ALL SELECT 'team_attributes', game, event_time FROM team_attributes_stream
    UNION ALL SELECT 'player_snapshots', game, event_time FROM player_snapshots_stream
    UNION ALL SELECT 'hero_positions', game, event_time FROM hero_positions_stream
)
GROUP BY ALL
