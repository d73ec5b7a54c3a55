"""Run a streaming job from its feeds to a sink and collect run metrics."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lanewatch.operators import decode, results, runs
from lanewatch.session import run_concurrently, temporary_settings
from lanewatch.sources.commits import empty_table
from lanewatch.sources.feeds import Feed
from lanewatch.sources.folders import Folder, scratch_scope
from lanewatch.sources.replay import Staged, open_streams
from lanewatch.sources.tables import SCHEMAS
from lanewatch.streaming.batches import Batch, StateStore
from lanewatch.streaming.job import FORGET_AFTER, StreamJob
from lanewatch.streaming.sinks import FanOutSink, RecordSink, Sink, TableSink

LIVE_TIME_LIMIT = timedelta(seconds=600)

# Excludes the end-of-replay sentinel, which is not feed data.
_IS_DATA_RECORD = "seq IS NOT NULL"
_POLL_SECONDS = 1


@dataclass
class RunLog:
    """A run's start, per-batch progress and termination events, as ``run_events`` table rows."""

    job_name: str
    run_id: int = field(default_factory=time.time_ns)
    events: list[tuple] = field(default_factory=list)
    # Input row counts computed by the job itself, keyed by batch ID and kept until logged.
    counted: dict[int, int] = field(default_factory=dict)

    def add(
        self,
        event_type: str,
        timestamp: datetime | None = None,
        input_rows: int | None = None,
    ) -> None:
        """Record an event. ``timestamp`` defaults to the current time."""
        timestamp = timestamp or datetime.now(timezone.utc)
        self.events.append(
            (self.run_id, self.job_name, event_type, timestamp, input_rows)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the recorded events as a DataFrame."""
        schema = StructType.fromDDL(SCHEMAS["run_events"])
        return spark.createDataFrame(
            pa.table(dict(zip(schema.names, zip(*self.events)))), schema
        )


def run_job(
    spark: SparkSession,
    job: StreamJob,
    feeds: Mapping[str, Feed],
    sink: Sink,
    checkpoint: str,
    *,
    quarantine: str | None = None,
    time_limit: timedelta | None = None,
    log: RunLog | None = None,
    shared: Staged | None = None,
) -> None:
    """Run ``job`` until its recordings end or ``time_limit`` expires. Live feeds are unbounded.

    A run with the same ``checkpoint`` and sink resumes where the last one stopped. Invalid
    records never fail the job and are written to the table at ``quarantine`` if one is given. A new
    run replays its recordings from the ``shared`` files, if provided, instead of staging its own.
    """
    if missing := [name for name in job.feeds if name not in feeds]:
        raise ValueError(f"{job.name} needs a source for {' and '.join(missing)}")

    feeds = {name: feeds[name] for name in job.feeds}
    streams = open_streams(
        spark, feeds, f"{checkpoint}/feeds", job.order, job.close_after, shared
    )
    if job.runs_per_batch:
        state_store = StateStore(spark, f"{checkpoint}/carried")
        writers = {
            "job": _build_foreach_batch_writer(job, streams, sink, state_store, log)
        }
    else:
        writers = {"job": _build_native_stream_writer(job, streams, sink, log)}
    if quarantine:
        rejects = (
            decode.REJECT_EXTRACTORS[name](df.filter(_IS_DATA_RECORD))
            for name, df in streams.items()
        )
        writers["quarantine"] = TableSink(quarantine).writer(
            reduce(DataFrame.union, rejects)
        )
    if not any(feed.is_live for feed in feeds.values()):
        writers = {
            writer_name: writer.trigger(availableNow=True)
            for writer_name, writer in writers.items()
        }

    queries: list[StreamingQuery] = []
    log_progress = _make_progress_logger(log) if log else lambda query: None
    if log:
        log.add(runs.STARTED)
    try:
        with temporary_settings(spark, {}, _stream_defaults(spark, checkpoint)):
            for writer_name, writer in writers.items():
                queries.append(
                    writer.start(checkpointLocation=f"{checkpoint}/{writer_name}")
                )
        _await_queries(queries, time_limit, log_progress)
    finally:
        for query in queries:
            query.stop()
        if log and queries:
            log_progress(queries[0])
            log.add(runs.TERMINATED)


def measure_run(
    spark: SparkSession,
    job: StreamJob,
    feeds: Mapping[str, Feed],
    sink: Sink,
    checkpoint: str,
    *,
    log_path: str | None = None,
    quarantine: str | None = None,
    time_limit: timedelta | None = None,
) -> DataFrame:
    """Run ``job`` and return one row with its throughput and the latency of all ``sink`` records.

    For live feeds, ``time_limit`` defaults to :data:`LIVE_TIME_LIMIT`. The run's events are
    appended to the table at ``log_path``, by default under ``checkpoint``, even if the run fails.
    Only JSON records include a write timestamp, so other sinks have no latency metrics.
    """
    if time_limit is None and any(feed.is_live for feed in feeds.values()):
        time_limit = LIVE_TIME_LIMIT
    log = RunLog(job.name)
    try:
        run_options = {"quarantine": quarantine, "time_limit": time_limit, "log": log}
        run_job(spark, job, feeds, sink, checkpoint, **run_options)
    finally:
        if log.events:
            events = log.table(spark).coalesce(1)
            events.write.mode("append").parquet(log_path or f"{checkpoint}/run_events")
    latency = runs.summarize_latency(_read_latencies(spark, sink, job.schema))
    return (
        runs.compute_throughput(events)
        .withColumn("latency", latency.select(struct("*")).scalar())
        .select(
            "job_name",
            "input_rows",
            "latency.num_records",
            "elapsed_ms",
            "records_per_second",
            *(f"latency.{name}" for name in latency.columns if name != "num_records"),
        )
    )


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return default streaming settings. The first two cannot change once a checkpoint exists."""
    conf_prefix = "spark.sql.streaming"
    package = "org.apache.spark.sql.execution.streaming"
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        f"{conf_prefix}.stateStore.providerClass": f"{package}.state.RocksDBStateStoreProvider",
        f"{conf_prefix}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Merges a hot key's rows into sessions before the shuffle.
        f"{conf_prefix}.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if Folder(spark, checkpoint).is_local():
        # On a local filesystem, the default checkpoint manager spawns several processes per rename.
        manager_class = f"{package}.checkpointing.FileSystemBasedCheckpointFileManager"
        defaults[f"{conf_prefix}.checkpointFileManagerClass"] = manager_class
    return defaults


def _read_latencies(spark: SparkSession, sink: Sink, schema: str) -> DataFrame:
    if isinstance(sink, FanOutSink):
        return reduce(
            DataFrame.union,
            (
                _read_latencies(spark, child_sink, schema)
                for _, child_sink in sink.routes
            ),
        )
    if isinstance(sink, RecordSink):
        return results.compute_latency_with_schema(sink.records(spark), schema)
    return empty_table(spark, "latency_ms bigint")


def _build_foreach_batch_writer(
    job: StreamJob,
    streams: Mapping[str, DataFrame],
    sink: Sink,
    state_store: StateStore,
    log: RunLog | None,
) -> DataStreamWriter:
    parameters = job.parameters
    state_ttl = parameters.pop(FORGET_AFTER, None)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        # Spark has committed the previous batch, so a restart never needs older state versions.
        state_store.release_before(batch_id - 1)
        batch = Batch(batch_id, records, state_store, state_ttl)
        if log:
            data_records = records.filter(_IS_DATA_RECORD)
            batch.pending.append(
                lambda: log.counted.update({batch_id: data_records.count()})
            )
        with scratch_scope():
            write_output = partial(
                sink.write_batch,
                job.presented(job.build(batch, **parameters)),
                batch_id,
            )
            run_concurrently(records.sparkSession, write_output, *batch.pending)

    tagged_streams = (
        df.select("seq", "record_time", "payload", lit(name).alias("feed"))
        for name, df in streams.items()
    )
    return reduce(DataFrame.union, tagged_streams).writeStream.foreachBatch(
        process_batch
    )


def _build_native_stream_writer(
    job: StreamJob, streams: Mapping[str, DataFrame], sink: Sink, log: RunLog | None
) -> DataStreamWriter:
    row_count = expr(f"count_if({_IS_DATA_RECORD}) AS rows")
    inputs = [
        df.observe(name, row_count) if log else df for name, df in streams.items()
    ]
    result = job.presented(job.build(*inputs, **job.parameters))
    if job.outputs[0].keys:
        return result.writeStream.foreachBatch(sink.write_batch).outputMode("update")
    return sink.writer(result)


def _make_progress_logger(log: RunLog) -> Callable[[StreamingQuery], None]:
    logged_batch_ids: set[int] = set()

    def log_new_batches(query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                progress.batchId not in logged_batch_ids
                and "addBatch" in progress.durationMs
            ):
                logged_batch_ids.add(progress.batchId)
                input_rows = sum(
                    metrics["rows"] for metrics in progress.observedMetrics.values()
                )
                input_rows += log.counted.pop(progress.batchId, 0)
                log.add(
                    runs.PROGRESS,
                    datetime.fromisoformat(progress.timestamp),
                    input_rows,
                )

    return log_new_batches


def _await_queries(
    queries: list[StreamingQuery],
    time_limit: timedelta | None,
    log_progress: Callable[[StreamingQuery], None],
) -> None:
    """Block until all queries terminate or ``time_limit`` expires; raise as soon as one fails."""
    deadline = (
        None if time_limit is None else time.monotonic() + time_limit.total_seconds()
    )
    while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
        log_progress(queries[0])
        if deadline is not None and time.monotonic() >= deadline:
            return
