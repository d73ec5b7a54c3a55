-- Hero attributes as JSON records.
-- uses: hero_snapshots
SELECT seq,
    json_object(
        'game', game, 'name', name, 'level', level, 'health', health, 'xp', xp,
        'eventTime', strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ')
    )::VARCHAR AS payload
FROM hero_snapshots
