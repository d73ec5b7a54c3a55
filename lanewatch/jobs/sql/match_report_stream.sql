-- Each hero's figures for every session that both feeds have left over ten minutes behind.
-- uses: typed_hero_messages, combat_events
WITH instants AS (
    SELECT game, event_time AS time FROM typed_hero_messages
    UNION SELECT game, combat_time FROM combat_events
), numbered AS (
    SELECT game, time, count(*) FILTER (time > before + INTERVAL 10 MINUTE) OVER so_far AS session
    FROM (SELECT *, lag(time) OVER (PARTITION BY game ORDER BY time) AS before FROM instants)
    WINDOW so_far AS (PARTITION BY game ORDER BY time)
), sessions AS (
    SELECT game, min(time) AS session_start, max(time) AS session_end
    FROM numbered
    GROUP BY game, session
    HAVING session_end + INTERVAL 10 MINUTE < (SELECT max(event_time) FROM typed_hero_messages)
        AND session_end + INTERVAL 10 MINUTE < (SELECT max(combat_time) FROM combat_events)
), heroes AS (
    SELECT game, session_start, session_end, name,
        last(team_number ORDER BY event_time, seq) FILTER (team_number IS NOT NULL) AS team_number,
        last(level ORDER BY event_time, seq) FILTER (level IS NOT NULL) AS level,
        last(xp ORDER BY event_time, seq) FILTER (xp IS NOT NULL) AS xp
    FROM sessions JOIN typed_hero_messages USING (game)
    WHERE event_time BETWEEN session_start AND session_end
    GROUP BY ALL
), sides AS (
    SELECT *, attacker AS unit, true AS attacks FROM combat_events
    UNION ALL SELECT *, target, false FROM combat_events
)
SELECT heroes.*,
    coalesce(sum(amount) FILTER (attacks AND combat_type = 'damage'), 0) AS damage_dealt,
    coalesce(sum(amount) FILTER (attacks AND combat_type = 'heal'), 0) AS healing_done,
    count(*) FILTER (attacks AND combat_type = 'ability') AS abilities,
    coalesce(sum(amount) FILTER (NOT attacks AND combat_type = 'damage'), 0) AS damage_taken,
    coalesce(sum(amount) FILTER (NOT attacks AND combat_type = 'gold'), 0) AS gold
FROM heroes LEFT JOIN sides
    ON heroes.game = sides.game AND combat_time BETWEEN session_start AND session_end
    AND starts_with(unit, 'npc_dota_hero')
    AND coalesce(upper(array_to_string(string_split(replace(unit, 'ß', 'ss'), '_')[4:], '')), '')
        = coalesce(upper(array_to_string(string_split(replace(name, 'ß', 'ss'), '_')[4:], '')), '')
GROUP BY ALL
