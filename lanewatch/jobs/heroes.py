"""Batch jobs for per-hero state and history."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.inputs import read_messages, quarantine_invalid_records
from lanewatch.operators import heroes, loads, routes, snapshots
from lanewatch.properties import ATTRIBUTE_COLUMNS, HERO_KEYS
from lanewatch.sources.commits import publish
from lanewatch.sources.folders import resolve_output_folder
from lanewatch.sources.tables import read_table


def hero_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    quarantine: str | None = None
) -> DataFrame:
    """Rebuild and publish every hero's full state after each message, in event-time order.

    Invalid records are skipped, and written to ``quarantine`` if it is provided.
    """
    quarantine_invalid_records(spark, data_dir, "hero_feed", quarantine)
    snapshots_df = snapshots.hero_snapshots(read_messages(spark, data_dir))
    return publish(snapshots_df, resolve_output_folder(spark, output, "snapshots").path)


def hero_state_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load_count: int = 3
) -> DataFrame:
    """Incrementally upsert the hero feed into a table of each hero's current state.

    Late messages fill in missing values or replace older ones, but never overwrite newer ones.
    """
    output_path = resolve_output_folder(spark, output, "hero-states").path
    for load in loads.split_into_loads(
        read_table(spark, data_dir, "hero_feed"), load_count
    ):
        loads.HERO_STATES.apply(load, output_path)
    return loads.HERO_STATES.read(spark, output_path)


def health_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every increase in a hero's health, using -1 as the baseline for its first snapshot."""
    return heroes.health_gains(read_messages(spark, data_dir))


def hero_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse snapshots into validity intervals for each hero's levels."""
    return heroes.build_level_history(read_messages(spark, data_dir))


def hero_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each hero's history into spawn-to-death intervals, with the experience gained."""
    return heroes.build_life_intervals(read_messages(spark, data_dir))


def distance_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled while alive, per hero and game."""
    return heroes.distance_travelled(read_messages(spark, data_dir))


def common_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent map routes, with a minimum support of five lives and one in a thousand."""
    return routes.common_routes(
        routes.build_region_paths(read_messages(spark, data_dir))
    )


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of where each team's living heroes spend their time, across all games."""
    return heroes.position_heatmap(read_messages(spark, data_dir))


def primary_attribute_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hero's successive attribute highs within each game."""
    highs_df = heroes.find_attribute_highs(_read_attributes(spark, data_dir), HERO_KEYS)
    return highs_df.select("seq", *HERO_KEYS, "attribute", "record_value", "event_time")


def primary_attribute_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each hero's attribute highs across all games, matching the streaming job."""
    highs_df = heroes.find_attribute_highs(_read_attributes(spark, data_dir), ["name"])
    return highs_df.select(
        "seq", "name", "game", "attribute", "record_value", "event_time"
    )


def _read_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = read_messages(spark, data_dir)
    return snapshots.hero_snapshots(messages_df, ATTRIBUTE_COLUMNS, tell_slice=True)
