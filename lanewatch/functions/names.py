"""Normalization of hero names, which are formatted differently in the two feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Prefixes for hero names in the combat log and for normalized join keys.
COMBAT_HERO_PREFIX = "npc_dota_hero"
HERO_KEY_PREFIX = "DOTA_HERO_"


def is_hero(name_col: str) -> Column:
    """Check whether the combat log unit in ``name_col`` is a hero."""
    return expr(f"startswith({name_col}, '{COMBAT_HERO_PREFIX}')")


def hero_key(name_col: str) -> Column:
    """Normalize the hero name in ``name_col`` to a join key shared by both feeds.

    The first three underscore-separated tokens identify the unit type, and the rest are its name.
    ``ent_unit_hero_BrellTiller`` and ``npc_dota_hero_brell_tiller`` both become
    ``DOTA_HERO_BRELLTILLER``.
    """
    base_name = f"replace(substr({name_col}, length(substring_index({name_col}, '_', 3)) + 2), '_')"
    # Replace 'i' first: upper() uses the JVM locale, and a Turkish locale would produce a dotted I.
    return expr(f"'{HERO_KEY_PREFIX}' || upper(replace({base_name}, 'i', 'I'))")
