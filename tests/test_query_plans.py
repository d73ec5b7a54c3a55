"""Tests for the physical plan properties that job performance depends on."""

import re

import pytest

from lanewatch.jobs import discover_jobs
from lanewatch.jobs.inputs import read_messages
from lanewatch.operators.snapshots import find_hero_cuts
from lanewatch.plans.sizes import TASK_INPUT_SETTING
from tests.support import write_data_dir, feed, settings, update


def get_final_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("hero_property_changes", 1, 0),
        ("health_gains", 1, 1),
        ("hero_lives", 1, 1),
        ("team_levels_backfill", 1, 2),
        ("territory_control", 1, 2),
        ("hit_context", 2, 3),
        ("kill_credits", 2, 4),
        ("match_summary", 2, 3),
        ("run_scorecard", 2, 4),
    ],
)
def test_plan_avoids_extra_scans_shuffles_and_python_udfs(
    spark, odd, name, scans, shuffles
):
    plan = get_final_plan(discover_jobs()[name](spark, odd))
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"\+- Exchange", plan)) <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert "shard" not in plan


def test_game_filter_is_pushed_down_below_line_split(spark, odd):
    plan = get_final_plan(read_messages(spark, odd).filter("game = 7"))
    assert plan.index("split(") < re.search(r"game#\d+L = 7", plan).start()


def test_only_skewed_hero_keys_are_sliced(spark, tmp_path):
    records = [
        (0, update("Flood" if i % 2 else "Calm", i % 2 or i, xp=1))
        for i in range(20_000)
    ]
    messages_df = read_messages(
        spark, write_data_dir(tmp_path, hero_feed=feed(records))
    )
    assert not find_hero_cuts(messages_df)
    with settings(spark, {TASK_INPUT_SETTING: "20000"}):
        split_points = find_hero_cuts(messages_df).points.to_pylist()
    assert {(point["game"], point["name"]) for point in split_points} == {
        (1, "ent_unit_hero_Flood")
    }
    bounds = [0, *(point["seq"] for point in split_points), len(records)]
    assert all(
        0 < end - start < len(records) / 4 for start, end in zip(bounds, bounds[1:])
    )


def test_burst_damage_uses_only_expanding_window_frames(spark, odd):
    """Spark re-aggregates a sliding window frame for every row, which takes quadratic time."""
    result_df = discover_jobs()["burst_damage"](spark, odd)
    frame_starts = re.findall(
        r"specifiedwindowframe\(\w+, ([-\w]+)", get_final_plan(result_df)
    )
    assert set(frame_starts) == {"unboundedpreceding"}
