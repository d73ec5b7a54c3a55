-- Each hero's state after every message, in event-time order, once it is complete.
-- uses: typed_hero_messages
SELECT *
FROM (
    SELECT seq, game, name,
        last_value(player_id IGNORE NULLS) OVER so_far AS player_id,
        last_value(level IGNORE NULLS) OVER so_far AS level,
        last_value(xp IGNORE NULLS) OVER so_far AS xp,
        last_value(health IGNORE NULLS) OVER so_far AS health,
        last_value(life_state IGNORE NULLS) OVER so_far AS life_state,
        last_value(cell_x IGNORE NULLS) OVER so_far AS cell_x,
        last_value(cell_y IGNORE NULLS) OVER so_far AS cell_y,
        last_value(vec_x IGNORE NULLS) OVER so_far AS vec_x,
        last_value(vec_y IGNORE NULLS) OVER so_far AS vec_y,
        last_value(team_number IGNORE NULLS) OVER so_far AS team_number,
        last_value(damage_min IGNORE NULLS) OVER so_far AS damage_min,
        last_value(damage_max IGNORE NULLS) OVER so_far AS damage_max,
        last_value(strength IGNORE NULLS) OVER so_far AS strength,
        last_value(agility IGNORE NULLS) OVER so_far AS agility,
        last_value(intellect IGNORE NULLS) OVER so_far AS intellect,
        event_time
    FROM typed_hero_messages
    WINDOW so_far AS (PARTITION BY game, name ORDER BY event_time, seq)
)
WHERE COLUMNS(*) IS NOT NULL
