"""Stateless projections and filters of hero snapshots, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewatch.functions.geometry import world_x, world_y
from lanewatch.properties import ATTRIBUTE_COLUMNS, HERO_KEYS, TEAMS

PROGRESS_COLUMNS = ("level", "health", "xp")


def hero_attributes(snapshots: DataFrame) -> DataFrame:
    """Select level, health and experience from each snapshot."""
    return snapshots.select("seq", *HERO_KEYS, *PROGRESS_COLUMNS, "event_time")


def team_attributes(snapshots: DataFrame, team: int = TEAMS[0]) -> DataFrame:
    """Select strength, agility and intellect from snapshots in which the hero is on ``team``."""
    team_snapshots = snapshots.filter(col("team_number") == team)
    return team_snapshots.select("seq", *HERO_KEYS, *ATTRIBUTE_COLUMNS, "event_time")


def filter_player_snapshots(snapshots: DataFrame, player_id: int = 0) -> DataFrame:
    """Return the full snapshots for one player slot across all games."""
    return snapshots.filter(col("player_id") == player_id)


def select_hero_positions(snapshots: DataFrame) -> DataFrame:
    """Select each snapshot's position in world coordinates."""
    return snapshots.select(
        "seq",
        *HERO_KEYS,
        world_x().alias("world_x"),
        world_y().alias("world_y"),
        "event_time"
    )
