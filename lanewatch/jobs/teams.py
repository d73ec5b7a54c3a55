"""Batch jobs for team levels, formations and territory in recorded games."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.inputs import read_messages
from lanewatch.operators import teams, territory
from lanewatch.operators.snapshots import find_game_cuts
from lanewatch.plans.slices import estimate_task_count
from lanewatch.properties import TEAM_KEYS


def team_levels_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every team's total level at each change, matching the streaming job's output."""
    return teams.compute_team_levels(read_messages(spark, data_dir))


def team_lead_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team 2's lead over team 3 in levels, experience and living heroes for each minute."""
    lead_columns = ["level_lead", "xp_lead", "alive_lead"]
    return teams.build_lead_timeline(read_messages(spark, data_dir), lead_columns)


def team_positions_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full team's five positions after every change in each game."""
    positions = _read_positions(spark, data_dir).select(
        "seq", *TEAM_KEYS, "event_time", "positions"
    )
    return teams.unpack_positions(positions)


def team_formation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's five positions by their bearing from the map origin."""
    return territory.rank_positions_by_bearing(_read_positions(spark, data_dir))


def territory_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each team's positions after every change."""
    return territory.compute_boundaries(_read_positions(spark, data_dir))


def territory_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each team's territory after every change."""
    return territory.compute_areas(_read_positions(spark, data_dir))


def territory_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much territory each team controlled over the course of its game."""
    messages = read_messages(spark, data_dir)
    return territory.summarize_control(
        teams.compute_team_positions(messages), find_game_cuts(messages)
    )


def territory_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the two teams' territories for each minute."""
    messages = read_messages(spark, data_dir)
    return territory.compute_overlaps(
        teams.compute_team_positions(messages), estimate_task_count(messages)
    )


def territory_intrusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each hero appears inside the opposing team's territory."""
    messages = read_messages(spark, data_dir)
    return territory.count_intrusions(messages, teams.compute_team_positions(messages))


def similar_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team's formation at the end of a minute, find a close match in another game."""
    messages = read_messages(spark, data_dir)
    return territory.find_similar_formations(
        teams.compute_team_positions(messages), estimate_task_count(messages)
    )


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.compute_team_positions(read_messages(spark, data_dir))
