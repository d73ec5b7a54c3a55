"""Run the streaming jobs to completion over the recorded feeds in a data directory.

Each job returns the final contents of its sink. It accepts the :class:`ReplayOptions` fields plus
its parameters from ``streaming.catalog``, such as ``team`` or ``window``. To consume Kafka topics
or landing folders, see :func:`measured_run`, :func:`live_job_plan` and ``streaming.runner``.
"""

import json
from dataclasses import dataclass, fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lanewatch.operators.feed_health import union_feeds
from lanewatch.sources.feeds import Feed, RecordedFeed, open_feed
from lanewatch.sources.folders import resolve_output_folder
from lanewatch.sources.replay import Order
from lanewatch.sources.tables import COMBAT_FEED, HERO_FEED, table_path
from lanewatch.streaming import catalog
from lanewatch.streaming.job import StreamJob
from lanewatch.streaming.plan import run_plan
from lanewatch.streaming.runner import measure_run, run_job
from lanewatch.streaming.sinks import with_console_output

# Durations are in seconds.
DEFAULT_PLAN = (
    {
        "job": "hero_jobs_fanout_stream",
        "parameters": {"team": 3, "player": 7, "forget_after": 300},
    },
    {
        "job": "damage_windows_stream",
        "parameters": {"window": 600, "slide": 120, "lateness": 300},
    },
    {"job": "attack_efficiency_stream", "parameters": {"horizon": 60}},
    {"job": "hourly_damage_stream"},
    {"job": "kda_scoreboard_stream"},
)


@dataclass(frozen=True)
class ReplayOptions:
    """Options for running a job over recorded feeds."""

    # Folder for the results, the checkpoint and quarantined invalid records. Reusing it resumes an
    # interrupted run and writes no new rows for a completed one.
    output: str | None = None
    # Whether to also print up to 100 rows of each micro-batch to the console.
    display: bool = False
    # Minimum number of micro-batches, and maximum rows per feed in each (by default this scales
    # with the cluster). A record is only late relative to earlier batches, so for arrival-order
    # jobs, set ``batch_rows`` to the size of a live micro-batch.
    batches: int | None = None
    batch_rows: int | None = None

    def recordings(
        self, data_dir: str, order: Order = Order.EVENT_TIME
    ) -> dict[str, Feed]:
        """Return the recorded hero and combat feeds in ``data_dir``, keyed by name."""
        # Spark drops late rows using the watermark from two batches earlier, so at least three
        # batches are needed for any to be dropped.
        batches = self.batches or (3 if order is Order.ARRIVAL else 1)
        return {
            name: RecordedFeed(table_path(data_dir, name), batches, self.batch_rows)
            for name in (HERO_FEED, COMBAT_FEED)
        }


def attack_efficiency_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """The main job: join each hit to the health its attacker gained within five minutes."""
    return _replay(spark, data_dir, catalog.attack_efficiency_stream, options)


def attack_efficiency_late_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run attack efficiency in arrival order; gains may be 2 minutes late, hits 10 seconds."""
    return _replay(spark, data_dir, catalog.attack_efficiency_late_stream, options)


def hit_gain_pairs_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each hit with every health gain of its attacker in the preceding five minutes."""
    return _replay(spark, data_dir, catalog.hit_gain_pairs_stream, options)


def hero_feed_relay(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Copy the raw hero feed unchanged, as a performance baseline for other streaming jobs."""
    return _replay(spark, data_dir, catalog.hero_feed_relay, options)


def hero_attributes_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each hero's level, health and experience after every change."""
    return _replay(spark, data_dir, catalog.hero_attributes_stream, options)


def team_attributes_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish strength, agility and intellect for the heroes of one ``team`` (default 2)."""
    return _replay(spark, data_dir, catalog.team_attributes_stream, options)


def player_snapshots_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track the full state of one ``player`` slot (default 0) in every game."""
    return _replay(spark, data_dir, catalog.player_snapshots_stream, options)


def hero_positions_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each hero's world coordinates after every change."""
    return _replay(spark, data_dir, catalog.hero_positions_stream, options)


def hero_snapshots_arrival_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Store full hero states, applying late changes as they arrive, and quarantine bad records."""
    return _replay(
        spark, data_dir, catalog.hero_snapshots_arrival_stream, options, quarantine=True
    )


def hero_silence_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Emit an alert when a hero has no updates for over two minutes, e.g. after a disconnect."""
    return _replay(spark, data_dir, catalog.hero_silence_stream, options)


def team_levels_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish a team's total level whenever a member appears or changes level."""
    return _replay(spark, data_dir, catalog.team_levels_stream, options)


def primary_attribute_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish each new attribute maximum for a hero, across all games."""
    return _replay(spark, data_dir, catalog.primary_attribute_stream, options)


def primary_attribute_by_game_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish each new attribute maximum for a hero, per game."""
    return _replay(spark, data_dir, catalog.primary_attribute_by_game_stream, options)


def health_gains_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish every increase in a hero's health as it happens."""
    return _replay(spark, data_dir, catalog.health_gains_stream, options)


def team_positions_stream(
    spark: SparkSession, data_dir: str, *, per_game: bool = False, **options
) -> DataFrame:
    """Publish each team's five current positions on every change.

    By default a team's state is shared across games, and its output stops once a sixth hero name
    appears, which suits a single-game feed. ``per_game`` also keys the state by game and adds the
    ``game`` column.
    """
    job = (
        catalog.team_positions_by_game_stream
        if per_game
        else catalog.team_positions_stream
    )
    return _replay(spark, data_dir, job, options)


def team_positions_by_game_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish the five current positions per game and team on every change."""
    return _replay(spark, data_dir, catalog.team_positions_by_game_stream, options)


def territory_area_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the area of each team's territory in every game."""
    return _replay(spark, data_dir, catalog.territory_area_stream, options)


def damage_events_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Filter the combat log to damage events."""
    return _replay(spark, data_dir, catalog.damage_events_stream, options)


def damage_windows_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each hero's damage per sliding five-minute window, two minutes after it ends."""
    return _replay(spark, data_dir, catalog.damage_windows_stream, options)


def damage_windows_late_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Publish sliding-window damage totals in arrival order, dropping hits that arrive too late."""
    return _replay(spark, data_dir, catalog.damage_windows_late_stream, options)


def team_fights_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sessionize hero-on-hero damage into fights and publish each one when it ends."""
    return _replay(spark, data_dir, catalog.team_fights_stream, options)


def combat_dedup_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Archive the combat log, deduplicating redelivered records."""
    return _replay(spark, data_dir, catalog.combat_dedup_stream, options)


def hourly_damage_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain running hourly damage totals per hero across all games."""
    return _replay(spark, data_dir, catalog.hourly_damage_stream, options)


def kda_scoreboard_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain a scoreboard of kills, deaths and assists per game and hero."""
    return _replay(spark, data_dir, catalog.kda_scoreboard_stream, options)


def match_report_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish every hero's damage, healing, abilities and gold once its match is inactive."""
    return _replay(spark, data_dir, catalog.match_report_stream, options)


def hero_jobs_fanout_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fan the hero feed out to four sinks in one pass, and count records per sink and game."""
    outputs = _replay_all(spark, data_dir, catalog.hero_jobs_fanout_stream, options)
    return (
        union_feeds(outputs, "game", "event_time")
        .groupBy(col("feed").alias("sink"), "game")
        .agg(
            count("*").alias("records"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def live_job_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    plan: str | None = None,
    hero_feed: str | None = None,
    combat_feed: str | None = None,
    output: str | None = None,
    live: bool = False,
    seconds: float | None = None,
) -> DataFrame:
    """Run several streaming jobs, each with its own parameters and sink, and summarize the output.

    ``plan`` is a JSON list like :data:`DEFAULT_PLAN`, whose entries may also specify a ``sink``.
    Checkpoints and default sinks are stored under ``output``. Feeds are specified as in
    :func:`measured_run`. The jobs stop when their input ends or after ``seconds``.
    """
    feeds = ReplayOptions().recordings(data_dir) | _open_feeds(
        hero_feed, combat_feed, live
    )
    entries = json.loads(plan) if plan else DEFAULT_PLAN
    folder = resolve_output_folder(spark, output, "plan")
    return run_plan(spark, entries, feeds, folder.path, _to_timedelta(seconds))


def measured_run(
    spark: SparkSession,
    data_dir: str,
    *,
    job_name: str = "attack_efficiency_stream",
    parameters: str | None = None,
    hero_feed: str | None = None,
    combat_feed: str | None = None,
    sink: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    seconds: float | None = None,
) -> DataFrame:
    """Run a streaming job by name, read its output back, and report its throughput and latency.

    The feeds and the ``sink`` may each be a path or a ``kafka://`` topic. They default to the
    recordings in ``data_dir`` and an empty scratch folder. With ``live``, feed paths are landing
    folders monitored for new files. The run stops when its input ends or after ``seconds``
    (default 600 for live feeds). Its event log is appended to ``run_events`` under ``checkpoint``.
    ``parameters`` is a JSON object of the job's parameters, with durations in seconds.
    """
    job = catalog.find_job(job_name).with_parameters(**json.loads(parameters or "{}"))
    recordings = ReplayOptions().recordings(data_dir, job.order)
    feeds = recordings | _open_feeds(hero_feed, combat_feed, live)
    result_sink = job.sink_at(
        sink or resolve_output_folder(spark, None, "results").path, as_records=True
    )
    checkpoint = resolve_output_folder(spark, checkpoint, "run").path
    return measure_run(
        spark, job, feeds, result_sink, checkpoint, time_limit=_to_timedelta(seconds)
    )


def _to_timedelta(seconds: float | None) -> timedelta | None:
    return None if seconds is None else timedelta(seconds=seconds)


def _open_feeds(
    hero_feed: str | None, combat_feed: str | None, live: bool
) -> dict[str, Feed]:
    locations = {HERO_FEED: hero_feed, COMBAT_FEED: combat_feed}
    return {
        name: open_feed(location, live)
        for name, location in locations.items()
        if location
    }


def _replay(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    options: dict,
    quarantine: bool = False,
) -> DataFrame:
    (result,) = _replay_all(spark, data_dir, job, options, quarantine).values()
    return result


def _replay_all(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    options: dict,
    quarantine: bool = False,
) -> dict[str, DataFrame]:
    """Run ``job`` and return its outputs as DataFrames, keyed by name."""
    replay_fields = {field.name for field in fields(ReplayOptions)}
    replay = ReplayOptions(
        **{name: options[name] for name in options.keys() & replay_fields}
    )
    job = job.with_parameters(
        **{name: options[name] for name in options.keys() - replay_fields}
    )
    folder = resolve_output_folder(spark, replay.output, "replay")
    sink = job.sink_at(folder / "results")
    run_job(
        spark,
        job,
        replay.recordings(data_dir, job.order),
        with_console_output(sink) if replay.display else sink,
        folder / "checkpoint",
        quarantine=folder / "quarantine" if quarantine or replay.output else None,
    )
    sinks = job.sinks_at(folder / "results")
    return {
        output.name: output_sink.read(spark, output.schema)
        for output, output_sink in sinks.items()
    }
