"""Shared helpers for reading and decoding job inputs."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import damage, decode
from lanewatch.sources.commits import publish
from lanewatch.sources.tables import read_table


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid messages from the recorded hero feed."""
    return decode.hero_messages(read_table(spark, data_dir, "hero_feed"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid events from the recorded combat log."""
    return decode.combat_events(read_table(spark, data_dir, "combat_feed"))


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read damage dealt by heroes from the recorded combat log."""
    return damage.hero_hits(read_events(spark, data_dir))


def quarantine_invalid_records(
    spark: SparkSession, data_dir: str, feed: str, quarantine_path: str | None
) -> None:
    """Publish invalid records from the ``feed`` table to ``quarantine_path``, if provided."""
    if quarantine_path:
        publish(
            decode.REJECT_EXTRACTORS[feed](read_table(spark, data_dir, feed)),
            quarantine_path,
        )
