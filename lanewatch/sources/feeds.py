"""Streaming feed sources: a Kafka topic, a landing folder, or a recorded table.

All three produce rows with ``FEED_SCHEMA``, so jobs are independent of the source type.
"""

import math
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from lanewatch.sources.tables import FEED_SCHEMA, read_parquet

TOPIC_SCHEME = "kafka://"

# Default micro-batch size limits per cluster core, used unless a feed sets its own limit.
ROWS_PER_CORE = 2_000_000
BYTES_PER_CORE = 32 * 1024**2

_SHARD_BITS = 16
_UNORDERED_BYTES_PER_CORE = 1024**3


class Feed(Protocol):
    """A source that can be read as a stream of raw records."""

    is_live: ClassVar[bool]

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the feed as a streaming DataFrame."""


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    max_batch_rows: int | None = None
    is_live: ClassVar[bool] = True

    @classmethod
    def parse(cls, uri: str) -> "Topic":
        """Parse a topic URI of the form ``kafka://host:port[,host:port...]/name``."""
        servers, _, name = uri.removeprefix(TOPIC_SCHEME).partition("/")
        if not (uri.startswith(TOPIC_SCHEME) and servers and name):
            raise ValueError(f"expected {TOPIC_SCHEME}host:port/topic, got {uri!r}")
        return cls(servers, name)

    def read_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka reader. Data loss on the topic doesn't fail the job."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
        }

    def write_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka writer."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        reader = spark.readStream.format("kafka").options(
            **self.read_options(),
            startingOffsets=self.starting_offsets,
            maxOffsetsPerTrigger=self.max_batch_rows or ROWS_PER_CORE * _cores(spark),
        )
        return from_kafka_records(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch DataFrame."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``FEED_SCHEMA``; ``seq`` is unique and increases within a partition.

    ``seq`` doesn't reflect arrival order across partitions. Jobs that rely on arrival order
    therefore need each hero's records in one partition, which holds if records are keyed by game.
    """
    return kafka_df.selectExpr(
        f"shiftleft(offset, {_SHARD_BITS}) + partition AS seq",
        "partition AS shard",
        "offset AS shard_offset",
        "try_cast(string(key) AS bigint) AS game_key",
        "timestamp AS record_time",
        "make_valid_utf8(string(value)) AS payload",
    )


@dataclass(frozen=True)
class LandingFolderFeed:
    """A landing folder that continuously receives Parquet files of feed records."""

    path: str
    max_batch_bytes: int | None = None
    is_live: ClassVar[bool] = True

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the folder's files, oldest first, ignoring any deleted before they are read."""
        reader = spark.readStream.schema(FEED_SCHEMA).option("ignoreMissingFiles", True)
        batch_bytes = self.max_batch_bytes or BYTES_PER_CORE * _cores(spark)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(self.path)


@dataclass(frozen=True)
class RecordedFeed:
    """A stored feed table. ``replay`` streams it in order, in at least ``min_batches`` batches."""

    path: str
    min_batches: int = 2
    max_batch_rows: int | None = None
    is_live: ClassVar[bool] = False

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the table's files directly, with no ordering guarantee."""
        batch_bytes = _UNORDERED_BYTES_PER_CORE * _cores(spark)
        reader = spark.readStream.schema(FEED_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source requires a folder or a glob, and the table may be a single file.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the whole table as a batch DataFrame."""
        return read_parquet(spark, self.path, FEED_SCHEMA)

    def batch_count(self, spark: SparkSession, num_rows: int) -> int:
        """Return the number of micro-batches for an ordered replay of ``num_rows`` rows."""
        batch_rows = self.max_batch_rows or ROWS_PER_CORE * _cores(spark)
        return max(self.min_batches, math.ceil(num_rows / batch_rows), 1)


def open_feed(location: str, live: bool = False) -> Feed:
    """Return a topic for a ``kafka://`` URI; otherwise a landing folder if ``live``, or a recording."""
    if location.startswith(TOPIC_SCHEME):
        return Topic.parse(location)
    return LandingFolderFeed(location) if live else RecordedFeed(location)


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
