"""Supported hero properties, and the key and sort columns of hero rows."""

from typing import NamedTuple


class Property(NamedTuple):
    """Mapping from a property's hero feed key to its snapshot column and data type."""

    key: str
    column: str
    data_type: str


# Supported hero feed keys, in snapshot column order.
PROPERTIES = (
    Property("m_iPlayerID", "player_id", "int"),
    Property("m_iCurrentLevel", "level", "int"),
    Property("m_iCurrentXP", "xp", "int"),
    Property("m_iHealth", "health", "int"),
    Property("m_lifeState", "life_state", "int"),
    Property("CBodyComponent.m_cellX", "cell_x", "int"),
    Property("CBodyComponent.m_cellY", "cell_y", "int"),
    Property("CBodyComponent.m_vecX", "vec_x", "float"),
    Property("CBodyComponent.m_vecY", "vec_y", "float"),
    Property("m_iTeamNum", "team_number", "int"),
    Property("m_iDamageMin", "damage_min", "int"),
    Property("m_iDamageMax", "damage_max", "int"),
    Property("m_flStrength", "strength", "float"),
    Property("m_flAgility", "agility", "float"),
    Property("m_flIntellect", "intellect", "float"),
)

PROPERTY_TYPES = {prop.column: prop.data_type for prop in PROPERTIES}
PROPERTY_COLUMNS = tuple(PROPERTY_TYPES)
POSITION_COLUMNS = ("cell_x", "cell_y", "vec_x", "vec_y")
ATTRIBUTE_COLUMNS = ("strength", "agility", "intellect")

# The ``carried`` column is a bitmask: bit i is set if the message contains PROPERTIES[i].
ALL_PROPERTIES_MASK = (1 << len(PROPERTIES)) - 1

# The life_state of a living hero, the two team numbers, and the size of a full team.
ALIVE = 0
TEAMS = (2, 3)
TEAM_SIZE = 5

# Sentinel values for a hero's health and level before its first snapshot.
INITIAL_HEALTH = -1
INITIAL_LEVEL = -1

HERO_KEYS = ("game", "name")
TEAM_KEYS = ("game", "team_number")
EVENT_ORDER = ("event_time", "seq")
