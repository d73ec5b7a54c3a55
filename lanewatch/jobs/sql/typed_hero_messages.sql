-- The valid hero records with a column per known property.
-- uses: hero_messages
SELECT seq, game, name, event_time,
    (max(property_value) FILTER (property = 'm_iPlayerID'))::INTEGER AS player_id,
    (max(property_value) FILTER (property = 'm_iCurrentLevel'))::INTEGER AS level,
    (max(property_value) FILTER (property = 'm_iCurrentXP'))::INTEGER AS xp,
    (max(property_value) FILTER (property = 'm_iHealth'))::INTEGER AS health,
    (max(property_value) FILTER (property = 'm_lifeState'))::INTEGER AS life_state,
    (max(property_value) FILTER (property = 'CBodyComponent.m_cellX'))::INTEGER AS cell_x,
    (max(property_value) FILTER (property = 'CBodyComponent.m_cellY'))::INTEGER AS cell_y,
    (max(property_value) FILTER (property = 'CBodyComponent.m_vecX'))::FLOAT AS vec_x,
    (max(property_value) FILTER (property = 'CBodyComponent.m_vecY'))::FLOAT AS vec_y,
    (max(property_value) FILTER (property = 'm_iTeamNum'))::INTEGER AS team_number,
    (max(property_value) FILTER (property = 'm_iDamageMin'))::INTEGER AS damage_min,
    (max(property_value) FILTER (property = 'm_iDamageMax'))::INTEGER AS damage_max,
    (max(property_value) FILTER (property = 'm_flStrength'))::FLOAT AS strength,
    (max(property_value) FILTER (property = 'm_flAgility'))::FLOAT AS agility,
    (max(property_value) FILTER (property = 'm_flIntellect'))::FLOAT AS intellect
FROM hero_messages LEFT JOIN hero_line_pairs USING (seq)
GROUP BY ALL
