"""Run streaming jobs concurrently, each with its own parameters, sink and checkpoint."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from lanewatch.session import run_concurrently
from lanewatch.sources.feeds import Feed, RecordedFeed
from lanewatch.sources.folders import Folder
from lanewatch.sources.replay import Order, Staged, stage_together
from lanewatch.streaming.catalog import find_job
from lanewatch.streaming.job import Output, StreamJob
from lanewatch.streaming.runner import run_job
from lanewatch.streaming.sinks import CONSOLE, Sink

_ENTRY_FIELDS = {"job", "parameters", "sink", "label"}


@dataclass(frozen=True)
class Entry:
    """A job in a plan. ``label`` names its directory and distinguishes runs of the same job."""

    label: str
    job: StreamJob
    sink: str
    checkpoint: str

    @classmethod
    def parse(cls, entry: Mapping, base_dir: str) -> "Entry":
        """Parse a mapping with ``job`` and optional ``parameters``, ``sink`` and ``label`` keys."""
        if "job" not in entry or not set(entry) <= _ENTRY_FIELDS:
            raise ValueError(
                f"an entry has a job, and may have parameters, sink, label: {entry}"
            )
        job = find_job(entry["job"]).with_parameters(**entry.get("parameters", {}))
        label = entry.get("label", job.name)
        sink = entry.get("sink", f"{base_dir}/{label}/results")
        return cls(label, job, sink, f"{base_dir}/{label}/checkpoint")

    def sinks(self) -> dict[str, tuple[Output, Sink]]:
        """Return the readable sinks and their outputs, keyed by their name in the report."""
        prefix = "" if self.label == self.job.name else f"{self.label}/"
        sinks = {} if self.sink == CONSOLE else self.job.sinks_at(self.sink)
        return {prefix + output.name: (output, sink) for output, sink in sinks.items()}


def run_plan(
    spark: SparkSession,
    plan: Sequence[Mapping],
    feeds: Mapping[str, Feed],
    base_dir: str,
    time_limit: timedelta | None = None,
) -> DataFrame:
    """Run the entries of ``plan`` concurrently and return ``sink, records, total`` for each sink.

    The whole plan is validated before any job starts. A failed job doesn't stop the others, and
    rerunning with the same ``base_dir`` resumes each job from its own checkpoint. ``total`` is the
    sum of the output's ``measure`` column.
    """
    entries = [Entry.parse(entry, base_dir) for entry in plan]
    if not entries or len({entry.label for entry in entries}) < len(entries):
        raise ValueError(
            "a plan needs entries, and a label for each that repeats a job"
        )
    staged = _stage_shared_recordings(spark, entries, feeds, f"{base_dir}/feeds")

    def run_entry(entry: Entry) -> None:
        job = entry.job
        sink = entry.job.sink_at(entry.sink)
        shared = staged.get(entry.label)
        run_job(
            spark,
            job,
            feeds,
            sink,
            entry.checkpoint,
            time_limit=time_limit,
            shared=shared,
        )

    run_concurrently(spark, *(partial(run_entry, entry) for entry in entries))
    summaries = (
        sink.read(spark, output.schema).select(
            lit(name),
            count("*"),
            expr(f"coalesce(sum(double({output.measure or 0})), 0D)"),
        )
        for entry in entries
        for name, (output, sink) in entry.sinks().items()
    )
    empty_summary = spark.range(0).selectExpr(
        "'' AS sink", "0L AS records", "0D AS total"
    )
    return reduce(DataFrame.union, summaries, empty_summary)


def _stage_shared_recordings(
    spark: SparkSession,
    entries: Sequence[Entry],
    feeds: Mapping[str, Feed],
    staging_dir: str,
) -> dict[str, Staged]:
    """Stage one sorted copy of the recordings and map the label of each new job using it to it.

    Arrival-order jobs stage their own copies because their results depend on batch boundaries.
    """
    recordings = {
        name: feed for name, feed in feeds.items() if isinstance(feed, RecordedFeed)
    }
    jobs = {
        entry.label: entry.job
        for entry in entries
        if entry.job.order is Order.EVENT_TIME
        and recordings.keys() & entry.job.feeds
        and not Folder(spark, entry.checkpoint).names()
    }
    if len(jobs) < 2:
        return {}
    feed_names = {name for job in jobs.values() for name in job.feeds}
    required_recordings = {
        name: feed for name, feed in recordings.items() if name in feed_names
    }
    close_after = max(
        (job.close_after for job in jobs.values() if job.flushes), default=None
    )
    try:
        return dict.fromkeys(
            jobs, stage_together(spark, required_recordings, staging_dir, close_after)
        )
    except (PySparkException, Py4JJavaError):
        # Fall back to per-job staging, so an unreadable recording fails only the jobs that read it.
        return {}
