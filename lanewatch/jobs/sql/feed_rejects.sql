-- The invalid records of both feeds.
-- uses: checked_hero_lines, checked_combat_lines
SELECT 'hero' AS feed, seq, event_time AS record_time, payload, reason
FROM checked_hero_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'combat', seq, combat_time, payload, reason
FROM checked_combat_lines WHERE reason IS NOT NULL
