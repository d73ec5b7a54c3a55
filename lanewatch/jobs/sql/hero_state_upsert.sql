-- Each hero's newest value of every property.
-- uses: typed_hero_messages
SELECT game, name,
    arg_max(player_id, (event_time, seq)) AS player_id,
    arg_max(level, (event_time, seq)) AS level,
    arg_max(xp, (event_time, seq)) AS xp,
    arg_max(health, (event_time, seq)) AS health,
    arg_max(life_state, (event_time, seq)) AS life_state,
    arg_max(cell_x, (event_time, seq)) AS cell_x,
    arg_max(cell_y, (event_time, seq)) AS cell_y,
    arg_max(vec_x, (event_time, seq)) AS vec_x,
    arg_max(vec_y, (event_time, seq)) AS vec_y,
    arg_max(team_number, (event_time, seq)) AS team_number,
    arg_max(damage_min, (event_time, seq)) AS damage_min,
    arg_max(damage_max, (event_time, seq)) AS damage_max,
    arg_max(strength, (event_time, seq)) AS strength,
    arg_max(agility, (event_time, seq)) AS agility,
    arg_max(intellect, (event_time, seq)) AS intellect,
    arg_max(seq, (event_time, seq)) AS last_seq, max(event_time) AS last_time, count(*) AS messages
FROM typed_hero_messages
GROUP BY ALL
