"""Tests for streaming behavior: recovery, late data, state eviction, sinks and run metrics."""

import json
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, spark_partition_id

from lanewatch.jobs import replays
from lanewatch.operators import runs
from lanewatch.sources.commits import CommitLog
from lanewatch.sources.feeds import (
    LandingFolderFeed,
    RecordedFeed,
    Topic,
    from_kafka_records,
    open_feed,
)
from lanewatch.sources.tables import FEED_SCHEMA, read_table, table_path
from lanewatch.streaming import catalog
from lanewatch.streaming.plan import run_plan
from lanewatch.streaming.runner import measure_run, run_job
from lanewatch.streaming.sinks import (
    ConsoleSink,
    FanOutSink,
    RecordFolderSink,
    RecordTopicSink,
    Sink,
    TableSink,
    open_sink,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    ALWAYS_SLICE,
    assert_results_equal,
    timestamp_at,
    write_data_dir,
    get_expected_result,
    feed,
    make_damage_line,
    make_initialize_line,
    to_sorted_rows,
    run_concurrently,
    get_selected_names,
    settings,
    update,
    write_rows,
)

# A valid message whose only effect is to advance the hero feed's event time.
NOOP_LINE = "update/1/x/y/z"

# One job per kind of state, plus overrides for jobs whose reference SQL has a different name.
STATEFUL_JOBS = [
    "attack_efficiency_stream",
    "combat_dedup_stream",
    "damage_windows_stream",
    "hero_silence_stream",
    "hero_snapshots_arrival_stream",
    "hero_snapshots_stream",
    "hit_gain_pairs_stream",
    "hourly_damage_stream",
    "kda_scoreboard_stream",
    "primary_attribute_stream",
    "team_fights_stream",
    "team_levels_stream",
    "team_positions_by_game_stream",
    "team_positions_stream",
]
SQL_NAME_OVERRIDES = {"hero_snapshots_stream": "hero_snapshots"}


@dataclass(frozen=True)
class CrashAfterWriteSink(Sink):
    """Raises after writing batch ``batch_id`` to ``sink``, before Spark commits the batch."""

    sink: Sink
    batch_id: int

    def write_batch(self, batch_df, batch_id):
        self.sink.write_batch(batch_df, batch_id)
        if batch_id == self.batch_id:
            raise RuntimeError("power cut")


def recordings(data, job, batches):
    return {
        name: RecordedFeed(table_path(data, name), min_batches=batches)
        for name in job.feeds
    }


def read_state_store(spark, checkpoint, **options):
    return spark.read.format("statestore").load(f"{checkpoint}/job", **options)


def read_latest_committed_state(spark, checkpoint, name):
    commit_log = CommitLog(spark, f"{checkpoint}/carried/{name}", "batch")
    return commit_log.read(commit_log.numbers()[-1])


def crash_and_resume(spark, data, name, folder):
    job = catalog.find_job(name)
    path = f"{folder}/sink"
    checkpoint = f"{folder}/checkpoint"
    sink = job.sink_at(path, as_records=True)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(
            spark,
            job,
            recordings(data, job, 4),
            CrashAfterWriteSink(sink, 1),
            checkpoint,
        )
    run_job(spark, job, recordings(data, job, 4), sink, checkpoint)
    return sink.read(spark, job.schema)


@pytest.fixture(scope="module")
def resumed(request, spark, odd, tmp_path_factory):
    return run_concurrently(
        {
            name: partial(
                crash_and_resume, spark, odd, name, tmp_path_factory.mktemp("crash")
            )
            for name in get_selected_names(request)
        }
    )


def test_match_reports_recover_from_crash_on_edge_case_games_with_pauses(
    spark, tmp_path
):
    def add_pauses(time):
        """Shift a timestamp to insert a gap of about ten minutes after every 100 seconds."""
        return time + (time - timestamp_at(0)) // timedelta(seconds=100) * timedelta(
            seconds=590
        )

    tables = {
        name: [
            (*row[:4], add_pauses(row[4]), row[5])
            for row in make_edge_case_tables(seed=1)[name]
        ]
        for name in ("hero_feed", "combat_feed")
    }
    data_dir = write_data_dir(tmp_path, **tables)
    expected = get_expected_result(data_dir, "match_report_stream")
    assert len(set(to_sorted_rows(expected, "game", "session_start"))) > len(
        set(to_sorted_rows(expected, "game"))
    )
    assert_results_equal(
        crash_and_resume(spark, data_dir, "match_report_stream", tmp_path), expected
    )
    retained_ends = to_sorted_rows(
        read_latest_committed_state(spark, f"{tmp_path}/checkpoint", "sessions"),
        "session_end",
    )
    assert min(retained_ends) > min(to_sorted_rows(expected, "session_end"))


def test_fan_out_recovers_from_crash_between_sink_writes(spark, odd, tmp_path):
    job = catalog.hero_attributes_stream
    checkpoint = str(tmp_path / "checkpoint")
    first_sink = TableSink(str(tmp_path / "first"))
    second_sink = TableSink(str(tmp_path / "second"))

    class FailingSink(Sink):
        def write_batch(self, batch_df, batch_id):
            raise RuntimeError("power cut")

    def run_with_sinks(*sinks):
        fan_out = FanOutSink([(lambda df: df, sink) for sink in sinks])
        run_job(spark, job, recordings(odd, job, 2), fan_out, checkpoint)

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_with_sinks(first_sink, FailingSink())
    assert (
        first_sink.read(spark, job.schema).count()
        > second_sink.read(spark, job.schema).count()
        == 0
    )
    run_with_sinks(first_sink, second_sink)
    for sink in (first_sink, second_sink):
        assert_results_equal(
            sink.read(spark, job.schema), get_expected_result(odd, job.name)
        )


def test_table_sink_rejects_batch_writes_to_file_sink_output(spark, odd, tmp_path):
    relayed_df = replays.hero_feed_relay(spark, odd, output=str(tmp_path))
    with pytest.raises(ValueError, match="only sink"):
        TableSink(str(tmp_path / "results")).write_batch(relayed_df, 1)


class IncrementalJobRunner:
    """Writes input one file per feed at a time, restarting the job from its checkpoint each time."""

    class Folder(LandingFolderFeed):
        is_live = False

    def __init__(self, spark, job, folder):
        self.spark = spark
        self.job = job
        self.folder = folder
        self.seq = 0
        self.checkpoint = str(folder / "checkpoint")

    def deliver(self, *columns, **records_by_feed):
        for name in self.job.feeds:
            rows = feed(records_by_feed.get(name, []), first_seq=self.seq)
            write_rows(self.folder / name / f"{self.seq}.parquet", name, rows)
        self.seq += 100
        feeds = {name: self.Folder(str(self.folder / name)) for name in self.job.feeds}
        sink = RecordFolderSink(str(self.folder / "sink"))
        run_job(self.spark, self.job, feeds, sink, self.checkpoint)
        return to_sorted_rows(sink.read(self.spark, self.job.schema), *columns)


def test_attack_efficiency_waits_for_late_gains_then_evicts_state(spark, tmp_path):
    runner = IncrementalJobRunner(spark, catalog.attack_efficiency_stream, tmp_path)
    deliver = partial(runner.deliver, "event_time", "attack_efficiency")
    initial_input = {
        "hero_feed": [
            (0, make_initialize_line("A", health=9)),
            (200, make_initialize_line("B")),
        ]
    }
    assert (
        deliver(
            **initial_input,
            combat_feed=[
                (100, make_damage_line("a", "b", 60)),
                (200, make_damage_line("c", "b", 1)),
            ],
        )
        == []
    )
    late_gain = [(90, update("A", health=29)), (1000, update("B", xp=1))]
    late_hit = [
        (191, make_damage_line("a", "b", 90)),
        (1000, make_damage_line("c", "b", 1)),
    ]
    finalized_rows = [(timestamp_at(100), 2.0), (timestamp_at(191), 3.0)]
    assert deliver(hero_feed=late_gain, combat_feed=late_hit) == finalized_rows

    # The hit behind the watermark is dropped. The message behind it still lowers the hero's health.
    late_messages = [(95, update("A", health=4)), (1001, update("A", health=9))]
    late_messages.append((2000, update("B", xp=2)))
    hits = [
        (150, make_damage_line("a", "b", 7)),
        (1002, make_damage_line("a", "b", 20)),
        (2000, make_damage_line("c", "b", 1)),
    ]
    assert deliver(hero_feed=late_messages, combat_feed=hits) == [
        *finalized_rows,
        (timestamp_at(1002), 4.0),
    ]
    assert min(
        to_sorted_rows(
            read_latest_committed_state(spark, runner.checkpoint, "hits"), "combat_time"
        )
    ) == (timestamp_at(1000),)
    assert (
        read_latest_committed_state(spark, runner.checkpoint, "gains")
        .filter("NOT is_new")
        .isEmpty()
    )


def test_allowed_lateness_is_exact_to_the_millisecond_in_arrival_order(spark, tmp_path):
    """In event-time order there would be four rows, with efficiencies of 7, 2, 2 and 1.5."""
    runner = IncrementalJobRunner(
        spark, catalog.attack_efficiency_late_stream, tmp_path
    )
    deliver = partial(runner.deliver, "event_time", "attack_efficiency")
    messages = [
        (0, make_initialize_line("A", health=9)),
        (0, make_initialize_line("B", health=9)),
        (400, NOOP_LINE),
    ]
    assert (
        deliver(hero_feed=messages, combat_feed=[(200, make_damage_line("c", "x", 1))])
        == []
    )

    # Hits may be up to ten seconds behind the latest hit.
    hits = [
        (189.999, make_damage_line("a", "x", 70)),
        (190, make_damage_line("a", "x", 20)),
        (900, make_damage_line("c", "x", 1)),
    ]
    hits += [
        (299.999, make_damage_line("b", "x", 60)),
        (300, make_damage_line("a", "x", 60)),
    ]
    finalized_rows = [(timestamp_at(190), 2.0), (timestamp_at(299.999), 6.0)]
    assert deliver(hero_feed=[(420, NOOP_LINE)], combat_feed=hits) == finalized_rows

    # Gains may be two minutes late. In arrival order, A's health rises by 30, falls and rises by 20.
    late_messages = [(299.999, update("B", health=29)), (300, update("A", health=39))]
    late_messages += [
        (298, update("A", health=9)),
        (299, update("A", health=29)),
        (900, NOOP_LINE),
    ]
    assert deliver(hero_feed=late_messages) == [
        *finalized_rows,
        (timestamp_at(300), 1.0),
    ]


def test_windows_accept_late_hits_until_closed(spark, tmp_path):
    runner = IncrementalJobRunner(spark, catalog.damage_windows_late_stream, tmp_path)
    deliver = partial(runner.deliver, "window_end", "hits")
    assert (
        deliver(
            combat_feed=[
                (30, make_damage_line("a", "b", 1)),
                (179.999, make_damage_line("a", "b", 1)),
            ]
        )
        == []
    )
    assert deliver(
        combat_feed=[
            (40, make_damage_line("a", "b", 1)),
            (180, make_damage_line("a", "b", 1)),
        ]
    ) == [(timestamp_at(60), 2)]
    closed_windows = deliver(
        combat_feed=[
            (50, make_damage_line("a", "b", 1)),
            (240, make_damage_line("a", "b", 1)),
        ]
    )
    assert closed_windows == [(timestamp_at(60), 2), (timestamp_at(120), 3)]


def test_hero_silence_emits_on_timeout_then_evicts_state(spark, tmp_path):
    runner = IncrementalJobRunner(spark, catalog.hero_silence_stream, tmp_path)
    messages = [
        (0, update("A", xp=1)),
        (0, update("A", xp=2)),
        (120, update("B", xp=1)),
    ]
    assert runner.deliver("last_seq", hero_feed=messages) == []
    assert runner.deliver("last_seq", hero_feed=[(120.001, update("B", xp=2))]) == [
        (1,)
    ]
    assert to_sorted_rows(
        read_state_store(spark, runner.checkpoint).select("key.name")
    ) == [("ent_unit_hero_B",)]


@pytest.mark.parametrize("folder", ["odd", "recorded"])
def test_late_windows_count_all_on_time_hits_without_overcounting(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    on_time_counts = Counter()
    max_event_time = datetime.min
    hits = to_sorted_rows(
        get_expected_result(data_dir, "hero_hits"),
        "seq",
        "combat_time",
        "game",
        "attacker",
    )
    for _, time, *hero_key in hits:
        if max_event_time - time < timedelta(minutes=2):
            minute = time.replace(second=0, microsecond=0)
            on_time_counts.update(
                (minute - timedelta(minutes=offset), *hero_key) for offset in range(5)
            )
        max_event_time = max(max_event_time, time)
    key_columns = ("window_start", "game", "attacker")
    metric_columns = ("hits", "damage_total", "event_time")
    batch_metrics = {
        r[:3]: r[3:]
        for r in to_sorted_rows(
            get_expected_result(data_dir, "damage_windows_merge"),
            *key_columns,
            *metric_columns,
        )
    }
    closed_keys = set(
        to_sorted_rows(
            get_expected_result(data_dir, "damage_windows_stream"), *key_columns
        )
    )
    actual = to_sorted_rows(
        replays.damage_windows_late_stream(spark, data_dir),
        *key_columns,
        *metric_columns,
    )
    emitted_keys = {row[:3] for row in actual}
    assert (
        len(emitted_keys) == len(actual)
        and closed_keys & set(on_time_counts) <= emitted_keys <= closed_keys
    )
    for row in actual:
        assert on_time_counts[row[:3]] <= row[3] <= batch_metrics[row[:3]][0]
        assert row[3] < batch_metrics[row[:3]][0] or row[3:] == batch_metrics[row[:3]]


def test_arrival_order_efficiencies_mostly_match_event_time_order(spark, recorded):
    arrival_order_rows = to_sorted_rows(
        replays.attack_efficiency_late_stream(spark, recorded)
    )
    event_order_rows = to_sorted_rows(
        get_expected_result(recorded, "attack_efficiency_stream")
    )
    assert len({row[:4] for row in arrival_order_rows}) == len(arrival_order_rows)
    assert len(set(arrival_order_rows) & set(event_order_rows)) > 0.9 * max(
        len(arrival_order_rows), len(event_order_rows)
    )


def test_stream_join_matches_late_gain_and_evicts_expired_state(spark, tmp_path):
    runner = IncrementalJobRunner(spark, catalog.hit_gain_pairs_stream, tmp_path)
    deliver = partial(runner.deliver, "combat_time", "gain_time")
    initial_pairs = deliver(
        hero_feed=[(0, make_initialize_line("A"))],
        combat_feed=[(100, make_damage_line("a", "b", 1))],
    )
    assert initial_pairs == [(timestamp_at(100), timestamp_at(0))]
    gains = [(90, update("A", health=600)), (1000, update("A", health=700))]
    pairs = deliver(
        hero_feed=gains, combat_feed=[(1000, make_damage_line("a", "b", 1))]
    )
    assert pairs == [
        *initial_pairs,
        (timestamp_at(100), timestamp_at(90)),
        (timestamp_at(1000), timestamp_at(1000)),
    ]
    assert deliver(combat_feed=[(1001, make_damage_line("c", "b", 1))]) == pairs
    for name, time_column in {"hits": "combat_time", "gains": "event_time"}.items():
        assert min(
            to_sorted_rows(
                read_latest_committed_state(spark, runner.checkpoint, name), time_column
            )
        ) == (timestamp_at(1000),)


def test_skewed_hero_rows_are_distributed_across_tasks_in_each_batch(spark, tmp_path):
    heroes = ["Flood" if i % 3 == 0 else f"Calm{i % 50}" for i in range(9000)]
    records = [(0, make_initialize_line(hero)) for hero in sorted(set(heroes))]
    records += [(1, update(hero, xp=i)) for i, hero in enumerate(heroes)]
    data_dir = write_data_dir(tmp_path, hero_feed=feed(records))
    job = catalog.hero_attributes_stream
    max_task_fractions = []

    class SkewTrackingSink(Sink):
        def write_batch(self, batch_df, batch_id):
            rows = to_sorted_rows(
                batch_df.select("name", spark_partition_id().alias("task"))
            )
            rows_per_task = Counter(
                task for name, task in rows if name.endswith("Flood")
            )
            max_task_fractions.append(
                max(rows_per_task.values()) / rows_per_task.total()
            )

    with settings(
        spark, ALWAYS_SLICE | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_job(
            spark,
            job,
            recordings(data_dir, job, 2),
            SkewTrackingSink(),
            str(tmp_path / "checkpoint"),
        )
    assert len(max_task_fractions) == 2 and max(max_task_fractions) < 0.3


def test_retains_only_state_commits_needed_for_restart(spark, odd, tmp_path):
    replays.attack_efficiency_stream(spark, odd, output=str(tmp_path), batches=5)
    for name in ("hits", "gains", "clock"):
        assert CommitLog(
            spark, f"{tmp_path}/checkpoint/carried/{name}", "batch"
        ).numbers() == [3, 4]


def test_keeps_far_future_records_and_drops_end_of_stream_sentinels(spark, tmp_path):
    future_seconds = (datetime(2201, 1, 1) - timestamp_at(0)).total_seconds()
    hits = [
        (0, make_damage_line("a", "b", 10)),
        (future_seconds, make_damage_line("a", "b", 20)),
    ]
    messages = [
        (0, make_initialize_line("A", health=9)),
        (future_seconds, update("A", health=19)),
    ]
    data_dir = write_data_dir(
        tmp_path, hero_feed=feed(messages), combat_feed=feed(hits)
    )
    archive_df = replays.combat_dedup_stream(
        spark, data_dir, output=str(tmp_path / "out"), lateness=0
    )
    assert to_sorted_rows(archive_df, "record_time", "payload") == [
        (timestamp_at(time), line) for time, line in hits
    ]
    assert (
        spark.read.schema("seq bigint")
        .parquet(str(tmp_path / "out/quarantine"))
        .isEmpty()
    )
    report = replays.measured_run(spark, data_dir).first()
    assert (report.input_rows, report.num_records) == (4, 2)


def test_replay_rejects_recording_that_grew_since_checkpoint(spark, tmp_path):
    def replay(num_records):
        records = feed(
            [(second, make_damage_line("a", "b", 1)) for second in range(num_records)]
        )
        data_dir = write_data_dir(tmp_path, combat_feed=records)
        return replays.combat_dedup_stream(
            spark, data_dir, output=str(tmp_path / "out"), batches=1
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert replay(10).count() == 10
    state_metadata_df = spark.read.format("state-metadata").load(
        str(tmp_path / "out/checkpoint/job")
    )
    assert state_metadata_df.first().numPartitions == 3
    with pytest.raises(ValueError, match="has changed"):
        replay(20)


def test_plan_processes_new_files_with_per_job_sinks_and_parameters(spark, tmp_path):
    plan = [
        {
            "job": "hero_jobs_fanout_stream",
            "parameters": {"team": 3, "forget_after": 60},
        },
        {"job": "hourly_damage_stream"},
        {"job": "kda_scoreboard_stream"},
    ]

    def deliver(first_seq, **records_by_feed):
        for name, lines in records_by_feed.items():
            write_rows(
                tmp_path / name / f"{first_seq}.parquet", name, feed(lines, first_seq)
            )
        feeds = {
            name: IncrementalJobRunner.Folder(str(tmp_path / name))
            for name in records_by_feed
        }
        return {
            row[0]: row[1:]
            for row in to_sorted_rows(run_plan(spark, plan, feeds, f"{tmp_path}/out"))
        }

    messages = [
        (0, make_initialize_line("A", team_number=3)),
        (0, make_initialize_line("B")),
    ]
    first_summary = deliver(
        0, hero_feed=messages, combat_feed=[(50, make_damage_line("a", "b", 7))]
    )
    assert (first_summary["hourly_damage"], first_summary["kda_scoreboard"]) == (
        (1, 7),
        (0, 0),
    )
    # B's update is just within the state TTL. A's comes after its state has expired.
    messages = [
        (60, update("B", life_state=1)),
        (60.001, update("A", xp=1)),
        (500, NOOP_LINE),
    ]
    second_summary = deliver(
        100, hero_feed=messages, combat_feed=[(500, make_damage_line("a", "b", 2))]
    )
    assert (second_summary["hourly_damage"], second_summary["kda_scoreboard"]) == (
        (1, 9),
        (2, 1),
    )
    assert (second_summary["hero_attributes"], second_summary["team_attributes"]) == (
        (3, 1500),
        (1, 10),
    )


def test_output_records_have_topic_fields_and_write_timestamp(spark, odd, tmp_path):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    replays.damage_windows_stream(spark, odd, output=str(tmp_path))
    records = to_sorted_rows(RecordFolderSink(str(tmp_path / "results")).records(spark))
    assert (
        start_time
        <= records[0][0]
        <= records[-1][0]
        <= start_time + timedelta(minutes=10)
    )
    fields = {name for _, payload in records for name in json.loads(payload)}
    assert fields == {"window", "game", "attacker", "damageTotal", "eventTime"}


def test_display_does_not_truncate_values_or_drop_result_rows(spark, tmp_path, capsys):
    target = "x" * 60
    data_dir = write_data_dir(
        tmp_path, combat_feed=feed([(0, make_damage_line("a", target, 1))] * 150)
    )
    assert replays.damage_events_stream(spark, data_dir, display=True).count() == 150
    assert capsys.readouterr().out.count(target) == 100


def test_measured_run_counts_every_record_once_and_logs_run_events(
    spark, odd, tmp_path
):
    report = replays.measured_run(spark, odd, checkpoint=str(tmp_path)).first()
    input_count = sum(
        read_table(spark, odd, name).count() for name in ("hero_feed", "combat_feed")
    )
    output_count = get_expected_result(odd, "attack_efficiency_stream").num_rows
    assert report[:3] == ("attack_efficiency_stream", input_count, output_count)
    assert report.records_per_second == input_count * 1000 // report.elapsed_ms
    assert (
        0
        < report.latency_min
        <= report.latency_95
        <= report.latency_99
        <= report.latency_max
    )
    assert report.latency_min <= report.latency_avg <= report.latency_max
    events_df = spark.read.parquet(str(tmp_path / "run_events"))
    first_event, *batch_events, last_event = [
        kind for _, kind in to_sorted_rows(events_df, "event_time", "event_kind")
    ]
    assert (first_event, set(batch_events), last_event) == (
        "started",
        {"progress"},
        "terminated",
    )
    assert runs.compute_throughput(events_df).first().input_rows == input_count


def test_live_run_stops_at_time_limit(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        "combat_feed",
        feed([(0, make_damage_line("a", "b", 1)), (0, "")]),
    )
    report = measure_run(
        spark,
        catalog.damage_events_stream,
        {"combat_feed": open_feed(str(tmp_path / "in"), live=True)},
        RecordFolderSink(str(tmp_path / "out")),
        str(tmp_path / "checkpoint"),
        time_limit=timedelta(seconds=10),
    ).first()
    assert (report.input_rows, report.num_records) == (2, 1)
    assert report.elapsed_ms >= 10_000 and not spark.streams.active


def test_run_leaves_session_config_unchanged(spark, odd):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        original_conf = spark.conf.getAll
        replays.hero_feed_relay(spark, odd)
        assert spark.conf.getAll == original_conf


def test_state_files_have_checksums_on_local_paths(spark, odd, tmp_path):
    replays.combat_dedup_stream(spark, odd, output=str(tmp_path))
    changelogs = list(tmp_path.rglob("[0-9]*.changelog"))
    assert changelogs and all(
        log.with_name(f"{log.name}.crc").exists() for log in changelogs
    )


def test_rejects_invalid_job_configuration(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="unknown job"):
        replays.measured_run(spark, odd, job_name="nonsense")
    with pytest.raises(ValueError, match="unknown parameter 'team'"):
        replays.damage_windows_stream(spark, odd, team=3)
    with pytest.raises(ValueError, match="a label"):
        replays.live_job_plan(
            spark, odd, plan=json.dumps([{"job": "hero_feed_relay"}] * 2)
        )
    with pytest.raises(ValueError, match="needs a source for hero_feed"):
        run_job(spark, catalog.hero_feed_relay, {}, ConsoleSink(), str(tmp_path))


def test_parses_kafka_topic_urls():
    topic = Topic("a:9092,b:9092", "hero")
    assert open_feed("kafka://a:9092,b:9092/hero") == topic
    assert open_sink("kafka://a:9092,b:9092/hero") == RecordTopicSink(topic)
    assert topic.read_options()["failOnDataLoss"] == "false"
    with pytest.raises(ValueError):
        Topic.parse("kafka://a:9092")


def test_converts_kafka_records_to_feed_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b"7", "é".encode(), 1, 5), (None, None, 2, 5), (b"x", b"\xff", 1, 6)],
        "key binary, value binary, partition int, offset bigint",
    ).withColumn("timestamp", current_timestamp())
    feed_df = from_kafka_records(kafka_df)
    assert feed_df.dtypes == spark.createDataFrame([], FEED_SCHEMA).dtypes
    actual = to_sorted_rows(feed_df, "seq", "game_key", "payload")
    assert [row[1:] for row in actual] == [(7, "é"), (None, None), (None, "�")]
    assert len({row[0] for row in actual}) == 3
