"""Check that the jobs in a plan replay one shared copy of the recordings and stay independent."""

import pytest
from pyspark.errors import AnalysisException

from lanewatch.functions.times import MINUTE
from lanewatch.sources.feeds import RecordedFeed
from lanewatch.sources.tables import COMBAT_FEED, HERO_FEED, read_table, table_path
from lanewatch.streaming import catalog, heroes
from lanewatch.streaming.batches import Batch, StateStore
from lanewatch.streaming.plan import run_plan
from tests.support import (
    write_data_dir,
    feed,
    make_damage_line,
    make_initialize_line,
    to_sorted_rows,
    update,
)

REPLAY_PLAN = [{"job": "hourly_damage_stream"}, {"job": "kda_scoreboard_stream"}]


@pytest.fixture
def recordings(tmp_path) -> dict[str, RecordedFeed]:
    messages = feed([(0, make_initialize_line("B")), (60, update("B", life_state=1))])
    hits = feed([(50, make_damage_line("a", "b", 7))])
    data_dir = write_data_dir(tmp_path / "data", hero_feed=messages, combat_feed=hits)
    return {
        name: RecordedFeed(table_path(data_dir, name), 1)
        for name in (HERO_FEED, COMBAT_FEED)
    }


def test_recordings_are_staged_once_and_modified_plan_resumes(
    spark, recordings, tmp_path
):
    plan_dir = tmp_path / "plan"
    expected = [("hourly_damage", 1, 7), ("kda_scoreboard", 2, 1)]
    assert (
        to_sorted_rows(run_plan(spark, REPLAY_PLAN, recordings, str(plan_dir)))
        == expected
    )
    assert len(list(plan_dir.rglob("replay=*"))) == 1
    modified_plan = [REPLAY_PLAN[0], {"job": "combat_dedup_stream"}]
    resumed_df = run_plan(spark, modified_plan, recordings, str(plan_dir))
    assert to_sorted_rows(resumed_df) == [("combat_dedup", 1, 0), expected[0]]


def test_missing_recording_fails_only_dependent_jobs(spark, recordings, tmp_path):
    feeds = recordings | {HERO_FEED: RecordedFeed(f"{tmp_path}/missing")}
    with pytest.raises(AnalysisException, match="missing"):
        run_plan(spark, REPLAY_PLAN, feeds, f"{tmp_path}/plan")
    job = catalog.hourly_damage_stream
    sink = job.sink_at(f"{tmp_path}/plan/{job.name}/results")
    assert to_sorted_rows(sink.read(spark, job.schema), "damage_total") == [(7,)]


def test_only_latest_hero_session_is_kept_in_state(spark, tmp_path):
    # A is never idle for over a minute. B exceeds that timeout once, so its state expires.
    records = [
        (0, make_initialize_line("A")),
        (60, update("A", xp=1)),
        (119, update("A", xp=2)),
    ]
    records += [
        (0, make_initialize_line("B")),
        (60.001, update("B", xp=1)),
        (119, update("B", xp=2)),
    ]
    records += [(179, update("A", level=2)), (179, update("B", level=2))]
    feed_df = read_table(
        spark, write_data_dir(tmp_path, hero_feed=feed(records)), HERO_FEED
    )
    feed_df, state_store = feed_df.selectExpr(
        "*", f"'{HERO_FEED}' AS feed"
    ), StateStore(spark, f"{tmp_path}/m")
    first_batch, second_batch = (
        Batch(batch_id, feed_df.filter(predicate), state_store, MINUTE)
        for batch_id, predicate in enumerate(["seq <= 6", "seq > 6"])
    )
    heroes.read_snapshots(first_batch, ["xp"])
    for write in first_batch.pending:
        write()
    assert to_sorted_rows(
        heroes.read_snapshots(second_batch, ["xp"]), "name", "xp"
    ) == [("ent_unit_hero_A", 2)]
