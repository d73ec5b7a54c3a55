-- The known keys of the hero feed, and whether each holds a float.
SELECT *
FROM (VALUES
    ('m_iPlayerID', false),
    ('m_iCurrentLevel', false),
    ('m_iCurrentXP', false),
    ('m_iHealth', false),
    ('m_lifeState', false),
    ('CBodyComponent.m_cellX', false),
    ('CBodyComponent.m_cellY', false),
    ('CBodyComponent.m_vecX', true),
    ('CBodyComponent.m_vecY', true),
    ('m_iTeamNum', false),
    ('m_iDamageMin', false),
    ('m_iDamageMax', false),
    ('m_flStrength', true),
    ('m_flAgility', true),
    ('m_flIntellect', true)
) AS known(property, is_float)
