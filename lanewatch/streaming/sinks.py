"""Streaming sinks. Folder sinks provide exactly-once output, including across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lanewatch.operators import results
from lanewatch.plans.reuse import ZSTD_WRITE_OPTIONS, materialize
from lanewatch.session import run_concurrently
from lanewatch.sources.commits import CommitLog, KeyedTable
from lanewatch.sources.feeds import TOPIC_SCHEME, Topic
from lanewatch.sources.folders import Folder, scratch_scope

CONSOLE = "console"
RECORD_SCHEMA = "record_time timestamp, payload string"

_FILE_SINK_LOG = "_spark_metadata"

Transform = Callable[[DataFrame], DataFrame]


class Sink(ABC):
    """Base class for micro-batch sinks. The last batch may be replayed after a restart."""

    @abstractmethod
    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. It must be fully evaluated for Spark to commit the job's state."""

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that targets this sink."""
        return rows.writeStream.foreachBatch(self.write_batch)


@dataclass(frozen=True)
class TableSink(Sink):
    """Appends typed rows to a Parquet table tied to a single checkpoint.

    Uses Spark's file sink when it is a job's only sink. When called per batch, it commits one
    folder for each batch. Readers would see only one of the two layouts, so a table must keep the
    layout it was created with.
    """

    path: str

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if Folder(rows.sparkSession, self.path).contains(_FILE_SINK_LOG):
            raise ValueError(
                f"{self.path} was begun as a job's only sink, and must stay that"
            )
        commit_log = CommitLog(rows.sparkSession, self.path, "batch")
        if commit_log.has(batch_id):
            drain(rows)
        else:
            commit_log.write(rows, batch_id, ZSTD_WRITE_OPTIONS)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        if CommitLog(rows.sparkSession, self.path, "batch").numbers():
            return super().writer(rows)
        return rows.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the rows of all committed batches."""
        Folder(spark, self.path).create()
        return spark.read.schema(schema).parquet(self.path).drop("batch")


class RecordSink(Sink):
    """Publishes rows as JSON records with a write timestamp."""

    @abstractmethod
    def records(self, spark: SparkSession) -> DataFrame:
        """Return all published records, with at least the columns of :data:`RECORD_SCHEMA`."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the published records and decode them using ``schema``."""
        return results.decode(self.records(spark), schema)


@dataclass(frozen=True)
class RecordFolderSink(RecordSink):
    """Writes JSON records to a Parquet table instead of a Kafka result topic."""

    path: str

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        TableSink(self.path).write_batch(self._stamped(rows), batch_id)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return TableSink(self.path).writer(self._stamped(rows))

    def records(self, spark: SparkSession) -> DataFrame:
        return TableSink(self.path).read(spark, RECORD_SCHEMA)

    @staticmethod
    def _stamped(rows: DataFrame) -> DataFrame:
        # current_timestamp() returns the batch start time, which would hide processing latency.
        now = (
            "timestamp_millis(bigint(reflect('java.lang.System', 'currentTimeMillis')))"
        )
        return results.encode(rows).selectExpr(f"{now} AS record_time", "payload")


@dataclass(frozen=True)
class RecordTopicSink(RecordSink):
    """Writes JSON records to a Kafka topic. An existing ``payload`` column is sent as is.

    Spark's Kafka sink provides at-least-once delivery.
    """

    topic: Topic

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._values(rows).write.format("kafka").options(
            **self.topic.write_options()
        ).save()

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return (
            self._values(rows)
            .writeStream.format("kafka")
            .options(**self.topic.write_options())
        )

    def records(self, spark: SparkSession) -> DataFrame:
        return self.topic.read(spark)

    @staticmethod
    def _values(rows: DataFrame) -> DataFrame:
        records = rows if "payload" in rows.columns else results.encode(rows)
        return records.select(col("payload").alias("value"))


@dataclass(frozen=True)
class UpsertSink(Sink):
    """Upserts each batch into a table with one row per key."""

    path: str
    keys: Sequence[str]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        table = KeyedTable(rows.sparkSession, self.path, self.keys)
        if table.last_load() == batch_id:
            drain(rows)
            return
        with computed_once(rows) as batch_df:
            table.upsert(batch_df, batch_id)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the latest row for each key."""
        return KeyedTable(spark, self.path, self.keys).read(schema)


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Displays the first ``max_rows`` rows of each batch, untruncated."""

    max_rows: int = 100

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Spark's built-in console sink would collect the entire batch to the driver first.
        with computed_once(rows) as batch_df:
            print(f"Batch {batch_id}")
            batch_df.show(self.max_rows, truncate=False)


@dataclass(frozen=True)
class FanOutSink(Sink):
    """Materializes each batch once and writes it to every sink with a per-sink transform."""

    routes: Sequence[tuple[Transform, Sink]]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with computed_once(rows) as batch_df:
            writes = (
                partial(sink.write_batch, fn(batch_df), batch_id)
                for fn, sink in self.routes
            )
            run_concurrently(rows.sparkSession, *writes)


def with_console_output(sink: Sink) -> Sink:
    """Wrap ``sink`` so that each batch is also printed to the console."""
    return FanOutSink([(lambda rows: rows, target) for target in (sink, ConsoleSink())])


def open_sink(location: str, keys: Sequence[str] = (), as_records: bool = True) -> Sink:
    """Create the sink for ``location``: the console, a ``kafka://`` topic, or a folder.

    Folder sinks upsert on ``keys`` if any are given, and append otherwise.
    """
    if location == CONSOLE:
        return ConsoleSink()
    if location.startswith(TOPIC_SCHEME):
        return RecordTopicSink(Topic.parse(location))
    if keys:
        return UpsertSink(location, keys)
    return RecordFolderSink(location) if as_records else TableSink(location)


def sub_location(location: str, name: str) -> str:
    """Return the location of a named output: a subfolder, a suffixed topic, or the console."""
    if location == CONSOLE:
        return location
    return f"{location}{'.' if location.startswith(TOPIC_SCHEME) else '/'}{name}"


def drain(rows: DataFrame) -> None:
    """Evaluate an already written batch with a no-op write so that Spark commits its state."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a batch for the ``with`` block so that actions don't rerun its state update."""
    with scratch_scope():
        yield materialize(rows, ZSTD_WRITE_OPTIONS)
