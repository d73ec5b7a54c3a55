"""Tests that task count, not task size, scales with the input, regardless of Spark's defaults."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id, to_json

from lanewatch.jobs import heroes, teams
from lanewatch.jobs.inputs import read_hits, read_messages
from lanewatch.models import death_risk, hit_damage
from lanewatch.operators import routes, territory
from lanewatch.operators.snapshots import find_game_cuts, find_hero_cuts, hero_snapshots
from lanewatch.operators.teams import compute_team_positions
from lanewatch.plans import ordered, slices
from lanewatch.plans.sizes import TASK_INPUT_SETTING
from tests.support import (
    assert_results_equal,
    write_data_dir,
    get_expected_result,
    feed,
    make_damage_line,
    make_initialize_line,
    to_sorted_rows,
    settings,
    to_normalized_table,
    update,
)


def write_games(output_dir: Path, update_counts: list[int]) -> str:
    """Write synthetic ten-hero games with the given numbers of updates, three per timestamp."""
    rng, messages, hits = Random(7), [], []
    upper_bounds = {
        "cell_x": 99,
        "cell_y": 99,
        "life_state": 2,
        "level": 3,
        "health": 500,
        "agility": 60,
    }
    for game, update_count in enumerate(update_counts, 1):
        for slot, name in enumerate("ABCDEFGHIJ"):
            position = {"cell_x": rng.randrange(99), "cell_y": rng.randrange(99)}
            messages.append(
                (
                    0,
                    make_initialize_line(
                        name, game, team_number=2 + slot % 2, **position
                    ),
                )
            )
        for step in range(update_count):
            column, upper_bound = rng.choice(list(upper_bounds.items()))
            change = {column: rng.randrange(upper_bound)}
            messages.append(
                (1 + step // 3, update(rng.choice("AAAABC"), game, **change))
            )
        hits += [
            (second, make_damage_line("a", "b", second, game)) for second in (2, 5)
        ]
    return write_data_dir(output_dir, hero_feed=feed(messages), combat_feed=feed(hits))


@pytest.fixture(scope="module")
def games(tmp_path_factory) -> str:
    return write_games(tmp_path_factory.mktemp("games"), [30] * 100)


@pytest.fixture(scope="module")
def hot_games(tmp_path_factory) -> str:
    """Skewed data: the first game and one of its heroes are sliced under :func:`as_large`."""
    return write_games(tmp_path_factory.mktemp("hot_games"), [900, 30, 30])


@contextmanager
def as_large(spark, data_dir: str):
    """Size tasks so the hero feed needs one per core, with only two default shuffle partitions."""
    feed_bytes = Path(data_dir, "hero_feed.parquet").stat().st_size
    bytes_per_task = feed_bytes // spark.sparkContext.defaultParallelism
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "_SMALLEST_SHARE_BYTES", 1)
        with settings(
            spark,
            {
                TASK_INPUT_SETTING: str(bytes_per_task),
                "spark.sql.shuffle.partitions": "2",
            },
        ):
            yield


def get_default_partitioned_shuffle_keys(df) -> set[str]:
    """Return the keys of each shuffle that uses the two default partitions of :func:`as_large`."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    assert "Exchange hashpartitioning" in plan
    return set(re.findall(r"Exchange hashpartitioning\((.*), 2\), [A-Z]", plan))


def assert_shuffle_partitioning(
    spark, data_dir: str, job, *default_shuffle_keys: str
) -> None:
    """Assert that only ``default_shuffle_keys`` use default partitioning and results are unchanged."""
    with as_large(spark, data_dir):
        result_df = job(spark, data_dir)
        assert get_default_partitioned_shuffle_keys(result_df) == set(
            default_shuffle_keys
        )
        assert (
            "REPARTITION_BY_NUM"
            in result_df._jdf.queryExecution().executedPlan().toString()
        )
        actual = to_normalized_table(result_df)
    assert actual.num_rows > 0
    assert_results_equal(actual, to_normalized_table(job(spark, data_dir)))


def test_scan_partition_size_does_not_grow_with_input(spark, monkeypatch):
    monkeypatch.setattr(slices, "_SMALLEST_SHARE_BYTES", 1)

    def get_max_partition_size(rows_per_core: int) -> int:
        df = spark.range(rows_per_core * spark.sparkContext.defaultParallelism)
        keyed_df = df.selectExpr("id div 4 AS key", "id AS seq")
        scanned_df = ordered.scan(
            keyed_df, ["key"], ["seq"], place=ordered.total(lit(1))
        )
        rows = to_sorted_rows(
            scanned_df.select(spark_partition_id().alias("task"), "place")
        )
        return max(Counter(task for task, _ in rows).values())

    with settings(spark, {TASK_INPUT_SETTING: "32000"}):
        assert get_max_partition_size(8000) < 1.5 * get_max_partition_size(2000)


def test_territory_control_is_repartitioned(spark, games):
    assert_shuffle_partitioning(spark, games, teams.territory_control)


def test_territory_intrusions_are_repartitioned(spark, games):
    assert_shuffle_partitioning(spark, games, teams.territory_intrusions)


def test_skewed_game_event_times_are_repartitioned(spark, tmp_path):
    data_dir = write_games(tmp_path, [900, 30, 30])
    with as_large(spark, data_dir):
        assert find_game_cuts(read_messages(spark, data_dir))
        result_df = teams.territory_intrusions(spark, data_dir)
        assert (
            "game, team_number, event_time"
            not in get_default_partitioned_shuffle_keys(result_df)
        )
        assert_results_equal(
            result_df, get_expected_result(data_dir, "territory_intrusions")
        )


def test_per_minute_formations_are_repartitioned(spark, games):
    def build_formations(spark, data_dir):
        latest_df = territory.get_latest_per_minute(
            compute_team_positions(read_messages(spark, data_dir))
        )
        return latest_df.withColumn("positions", to_json("positions"))

    assert_shuffle_partitioning(spark, games, build_formations)


def test_hero_lives_are_repartitioned(spark, games):
    assert_shuffle_partitioning(spark, games, heroes.hero_lives)


def test_hero_level_history_is_repartitioned(spark, games):
    assert_shuffle_partitioning(spark, games, heroes.hero_level_history)


def test_only_candidate_maxima_use_default_partitioning_across_games(spark, games):
    assert_shuffle_partitioning(spark, games, heroes.primary_attribute_backfill, "name")


def test_territory_overlap_is_repartitioned_until_aggregated_by_minute(spark, games):
    assert_shuffle_partitioning(spark, games, teams.territory_overlap)


def test_death_risk_examples_are_repartitioned(spark, games):
    def build_examples(spark, data_dir):
        return death_risk.build_examples(read_messages(spark, data_dir))

    assert_shuffle_partitioning(spark, games, build_examples)


def test_only_candidate_maxima_use_default_partitioning_within_games(spark, games):
    assert_shuffle_partitioning(
        spark, games, heroes.primary_attribute_by_game, "game, name"
    )


def test_damage_examples_are_repartitioned_until_reduced_to_hits(spark, games):
    def build_examples(spark, data_dir):
        return hit_damage.examples(
            read_hits(spark, data_dir), read_messages(spark, data_dir)
        )

    with as_large(spark, games):
        result_df = build_examples(spark, games)
        assert [
            keys.split(",")[0]
            for keys in get_default_partitioned_shuffle_keys(result_df)
        ] == ["seq"]
        actual = to_normalized_table(result_df)
    assert actual.num_rows > 0
    assert_results_equal(actual, to_normalized_table(build_examples(spark, games)))


def test_routes_are_repartitioned(spark, games):
    def build_paths(spark, data_dir):
        return routes.build_region_paths(read_messages(spark, data_dir))

    assert_shuffle_partitioning(spark, games, build_paths)
    expected = get_expected_result(games, "common_routes")
    assert expected.num_rows > 0
    with as_large(spark, games):
        assert_results_equal(heroes.common_routes(spark, games), expected)


def test_skewed_game_rosters_and_per_minute_formations_are_repartitioned(
    spark, hot_games
):
    def build_formations(*task_count_args):
        latest_df = territory.get_latest_per_minute(
            compute_team_positions(messages_df), *task_count_args
        )
        return latest_df.withColumn("positions", to_json("positions"))

    messages_df = read_messages(spark, hot_games)
    with as_large(spark, hot_games):
        assert find_game_cuts(messages_df)
        plan = (
            compute_team_positions(messages_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert re.search(r"ShuffledHashJoin .*_slice.*\n.*REPARTITION_BY_NUM", plan)
        result_df = build_formations(slices.estimate_task_count(messages_df))
        assert not any(
            "minute_start" in keys
            for keys in get_default_partitioned_shuffle_keys(result_df)
        )
        actual = to_normalized_table(result_df)
    assert actual.num_rows > 0
    assert_results_equal(actual, to_normalized_table(build_formations()))


def test_skewed_hero_slices_do_not_copy_input_columns(spark, hot_games):
    messages_df = read_messages(spark, hot_games)
    with as_large(spark, hot_games):
        assert find_hero_cuts(messages_df)
        snapshots_df = hero_snapshots(
            messages_df, ["life_state", "xp"], previous=["life_state"]
        )
        assert (
            "_input_"
            not in snapshots_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_results_equal(
            heroes.hero_lives(spark, hot_games),
            get_expected_result(hot_games, "hero_lives"),
        )


def test_skewed_hero_level_history_is_repartitioned(spark, hot_games):
    with as_large(spark, hot_games):
        assert find_hero_cuts(read_messages(spark, hot_games))
        result_df = heroes.hero_level_history(spark, hot_games)
        assert get_default_partitioned_shuffle_keys(result_df) == set()
        assert_results_equal(
            result_df, get_expected_result(hot_games, "hero_level_history")
        )


def test_life_spanning_slices_uses_latest_xp(spark, tmp_path):
    records = [
        (0, make_initialize_line("A")),
        *((i, update("A", xp=900 - i)) for i in range(1, 600)),
    ]
    data_dir = write_data_dir(tmp_path, hero_feed=feed(records))
    with as_large(spark, data_dir):
        assert find_hero_cuts(read_messages(spark, data_dir))
        assert to_sorted_rows(
            heroes.hero_lives(spark, data_dir), "life_no", "xp_gained"
        ) == [(1, 301)]


def test_skewed_game_territory_overlap_is_repartitioned(spark, hot_games):
    roster_shuffle_keys = {
        "game, team_number",
        "game, team_number, name",
        "game, team_number, _slice",
    }
    with as_large(spark, hot_games):
        result_df = teams.territory_overlap(spark, hot_games)
        assert get_default_partitioned_shuffle_keys(result_df) == roster_shuffle_keys
        actual = to_normalized_table(result_df)
    assert actual.num_rows > 0
    assert_results_equal(
        actual, to_normalized_table(teams.territory_overlap(spark, hot_games))
    )


def test_death_risk_examples_are_sorted_once(spark, hot_games):
    unsliced_df = death_risk.build_examples(read_messages(spark, hot_games))
    assert (
        unsliced_df._jdf.queryExecution().executedPlan().toString().count("- Sort [")
        == 1
    )
    with as_large(spark, hot_games):
        messages_df = read_messages(spark, hot_games)
        assert find_hero_cuts(messages_df)
        assert_results_equal(
            death_risk.build_examples(messages_df), to_normalized_table(unsliced_df)
        )


def test_attacker_and_target_state_shuffle_is_sized_by_combat_log(spark, tmp_path):
    def build_examples(spark, data_dir):
        return hit_damage.examples(
            read_hits(spark, data_dir), read_messages(spark, data_dir)
        )

    messages = [
        (0, make_initialize_line(name, game)) for game in range(100) for name in "AB"
    ]
    hits = [
        (second, make_damage_line("a", "b", second, game))
        for game in range(100)
        for second in (1, 2, 3)
    ]
    data_dir = write_data_dir(
        tmp_path, hero_feed=feed(messages), combat_feed=feed(hits)
    )
    assert_shuffle_partitioning(spark, data_dir, build_examples)
