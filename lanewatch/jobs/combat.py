"""Batch jobs for combat data: damage, its relation to health, kills and fights."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.inputs import read_events, read_hits, read_messages
from lanewatch.operators import damage, exchanges, fights, heroes, loads
from lanewatch.sources.commits import publish
from lanewatch.sources.folders import resolve_output_folder
from lanewatch.sources.tables import read_table


def hero_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract damage dealt by heroes, with normalized name keys for joining the two feeds."""
    return read_hits(spark, data_dir).drop("combat_type")


def hit_gain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hit to its attacker's health gains in the preceding five minutes."""
    gains_df = heroes.health_gains(read_messages(spark, data_dir))
    return exchanges.hit_gain_pairs(read_hits(spark, data_dir), gains_df)


def attack_efficiency_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill and publish each hit's damage per point of recently gained health.

    Results match the streaming job, and late records are included at their event time.
    """
    hits_df = read_hits(spark, data_dir)
    messages_df = read_messages(spark, data_dir)
    efficiency_df = exchanges.attack_efficiency(hits_df, messages_df)
    return publish(
        efficiency_df, resolve_output_folder(spark, output, "efficiency").path
    )


def hit_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each hit with the latest prior state of its attacker and target."""
    return exchanges.hit_context(
        read_hits(spark, data_dir), read_messages(spark, data_dir)
    )


def hit_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of damage per hit, by hero and level."""
    return exchanges.damage_quantiles(
        read_hits(spark, data_dir), read_messages(spark, data_dir)
    )


def kill_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each death to the last hero that hit the victim, and count assists."""
    return exchanges.kill_credits(
        read_messages(spark, data_dir), read_hits(spark, data_dir)
    )


def damage_health_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hero's damage taken in the combat log with health lost in the hero feed."""
    return exchanges.reconcile_damage(
        read_events(spark, data_dir), read_messages(spark, data_dir)
    )


def damage_windows_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load_count: int = 3
) -> DataFrame:
    """Incrementally merge the combat log into a table of sliding-window damage totals.

    Unlike the streaming job, this never drops late hits; they update the windows they belong to.
    """
    output_path = resolve_output_folder(spark, output, "damage-windows").path
    for load in loads.split_into_loads(
        read_table(spark, data_dir, "combat_feed"), load_count
    ):
        loads.DAMAGE_WINDOWS.apply(load, output_path)
    return loads.DAMAGE_WINDOWS.read(spark, output_path)


def top_damage_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three heroes by damage dealt per game and five-minute window."""
    return damage.rank_top_dealers(read_hits(spark, data_dir))


def burst_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten-second window with the most damage dealt per hero and game."""
    return damage.find_peak_bursts(read_hits(spark, data_dir))


def damage_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate damage by attacker and target across games, with totals under the key ``ALL``."""
    return damage.aggregate_matchups(read_hits(spark, data_dir))


def skirmish_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hero-on-hero hits into skirmishes by participants, separating concurrent fights."""
    return fights.detect_skirmishes(read_hits(spark, data_dir))


def deadly_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected map regions with the most hero deaths across all games."""
    return fights.find_death_hotspots(
        heroes.find_deaths(read_messages(spark, data_dir), ["cell_x", "cell_y"])
    )


def match_impact_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hero's impact per game, giving more weight to damage on high-impact heroes."""
    return fights.compute_impact_scores(read_hits(spark, data_dir))
