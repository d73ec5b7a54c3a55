"""Jobs that decode the raw feeds and run data quality checks.

Invalid records do not fail a job by default. Jobs given a ``quarantine`` path write them there.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.inputs import (
    read_events,
    read_hits,
    read_messages,
    quarantine_invalid_records,
)
from lanewatch.operators import decode, feed_health
from lanewatch.sources.commits import publish
from lanewatch.sources.folders import resolve_output_folder
from lanewatch.sources.tables import read_table


def hero_messages(
    spark: SparkSession, data_dir: str, *, quarantine: str | None = None
) -> DataFrame:
    """Validate the hero feed and return each valid record's action, game, hero and key count."""
    quarantine_invalid_records(spark, data_dir, "hero_feed", quarantine)
    return decode.decode_hero_envelopes(read_table(spark, data_dir, "hero_feed"))


def hero_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the hero feed into a change log with one row per property, including unknown ones."""
    return decode.hero_property_changes(read_table(spark, data_dir, "hero_feed"))


def combat_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Publish the combat log as a typed table, skipping or quarantining malformed records."""
    quarantine_invalid_records(spark, data_dir, "combat_feed", quarantine)
    return publish(
        read_events(spark, data_dir),
        resolve_output_folder(spark, output, "events").path,
    )


def feed_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine undecodable records from both input feeds, with the rejection reason.

    In ``strict`` mode, any rejected record fails the job after the quarantine table is written,
    so the records are still available for inspection.
    """
    rejects_df = decode.hero_rejects(
        read_table(spark, data_dir, "hero_feed")
    ).unionByName(decode.combat_rejects(read_table(spark, data_dir, "combat_feed")))
    quarantined_df = publish(
        rejects_df, resolve_output_folder(spark, output, "rejects").path
    )
    if strict:
        decode.require_no_rejects(quarantined_df)
    return quarantined_df


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record lateness per feed and day to evaluate the streaming jobs' allowed lateness."""
    return feed_health.compute_lateness(_read_feeds(spark, data_dir, "hero", "combat"))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing offset ranges in each topic, which the streaming jobs silently skip."""
    return feed_health.find_offset_gaps(
        _read_feeds(spark, data_dir, "hero", "combat", "output")
    )


def hero_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched, colliding and unmatched hero names when joining the two feeds."""
    return feed_health.reconcile_hero_names(
        read_messages(spark, data_dir), read_hits(spark, data_dir)
    )


def active_heroes_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall active game and hero counts to size streaming state."""
    return feed_health.summarize_activity(read_messages(spark, data_dir))


def heavy_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the hero feed: heroes whose message volume would overload a state key."""
    return feed_health.find_hot_keys(read_messages(spark, data_dir))


def _read_feeds(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, f"{name}_feed") for name in names}
