"""Tests for approximate, sampling and iterative jobs against exact results and error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanewatch.jobs import combat, feeds, matches, runs, sql, teams
from lanewatch.models.ratings import fit_duel_ratings
from lanewatch.operators.matches import sample_games
from tests.support import (
    assert_approx_nearest_neighbors,
    get_expected_result,
    run_duckdb_query,
    to_sorted_rows,
)


@pytest.fixture(params=["odd", "many_games"])
def data(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_percentiles(estimates, probabilities, values, relative_error):
    """Assert that each estimate is in ``values`` with rank error <= ``relative_error * n + 2``."""
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - relative_error * count - 2
            <= probability * count
            <= max_rank + relative_error * count + 2
        )


def test_latency_report(spark, data):
    latencies = (
        get_expected_result(data, "record_latency")["latency_ms"]
        .drop_null()
        .to_pylist()
    )
    ((minimum, mean, *percentiles, maximum, count),) = to_sorted_rows(
        runs.latency_report(spark, data)
    )
    assert (minimum, maximum, count) == (min(latencies), max(latencies), len(latencies))
    assert mean == pytest.approx(np.mean(latencies))
    assert_percentiles(percentiles, (0.95, 0.99), latencies, 0.0002)


def test_latency_percentiles_by_job(spark, data):
    job_by_run = dict(
        to_sorted_rows(
            get_expected_result(data, "throughput_report"), "run_id", "job_name"
        )
    )
    records = to_sorted_rows(
        get_expected_result(data, "record_latency"),
        "run_id",
        "record_time",
        "latency_ms",
    )
    groups = group_by_key(
        ((job_by_run.get(run_id) or "unknown", period), latency)
        for run_id, record_time, latency in records
        for period in (str(record_time.date()), "all")
        if latency is not None
    )
    actual = to_sorted_rows(runs.latency_percentiles_by_job(spark, data))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for row in actual:
        assert_percentiles(row[3:], (0.5, 0.95, 0.99), groups[row[:2]], 0.005)


def test_hit_damage_quantiles(spark, data):
    hits = to_sorted_rows(
        get_expected_result(data, "hit_context"),
        "attacker_key",
        "attacker_level",
        "amount",
    )
    groups = group_by_key((row[:2], row[2]) for row in hits if None not in row)
    actual = to_sorted_rows(combat.hit_damage_quantiles(spark, data))
    assert [row[:2] for row in actual] == sorted(groups)
    for hero, level, count, minimum, *percentiles, maximum in actual:
        amounts = groups[hero, level]
        assert (count, minimum, maximum) == (len(amounts), min(amounts), max(amounts))
        assert_percentiles(percentiles, (0.5, 0.9, 0.99), amounts, 0.005)


def test_active_heroes_estimate(spark, data):
    messages = to_sorted_rows(
        get_expected_result(data, "hero_messages"), "event_time", "game", "name"
    )
    groups = group_by_key(
        (period, (game, name))
        for event_time, game, name in messages
        for period in (str(event_time)[:13], str(event_time)[:10], "all")
    )
    actual = to_sorted_rows(feeds.active_heroes_estimate(spark, data))
    assert [row[:2] for row in actual] == sorted(
        (key, len(v)) for key, v in groups.items()
    )
    for period, _, game_count, hero_count in actual:
        active_heroes = set(groups[period])
        assert game_count == pytest.approx(
            len({game for game, _ in active_heroes}), rel=0.05, abs=2
        )
        assert hero_count == pytest.approx(len(active_heroes), rel=0.05, abs=2)


def test_similar_formations(spark, many_games):
    formations = run_duckdb_query(
        many_games,
        f"""SELECT * FROM ({sql.build_statement("team_positions_by_game")})
            QUALIFY row_number() OVER (
                PARTITION BY game, team_number, date_trunc('minute', event_time)
                ORDER BY event_time DESC, seq DESC
            ) = 1
            ORDER BY seq""",
    )
    x, y = (
        np.column_stack([formations[f"{axis}{i}"] for i in range(1, 6)])
        for axis in "xy"
    )
    sort_indices = np.lexsort((y, x, (np.degrees(np.arctan2(y, x)) + 90) % 360))
    vectors = np.hstack([np.take_along_axis(axis, sort_indices, 1) for axis in (x, y)])
    actual = to_sorted_rows(teams.similar_formations(spark, many_games))
    assert_approx_nearest_neighbors(
        actual, formations["seq"].to_numpy(), formations["game"].to_numpy(), vectors
    )


def test_match_impact_rank(spark, data):
    columns = ("game", "attacker_key", "target_key", "amount", "on_other_hero")
    hits = to_sorted_rows(get_expected_result(data, "hero_hits"), *columns)
    hits_by_game = group_by_key(
        (row[0], row[1:4]) for row in hits if row[4] and (row[3] or 0) > 0
    )
    expected = {}
    for game, game_hits in hits_by_game.items():
        heroes = sorted({hero for hit in game_hits for hero in hit[:2]})
        damage_matrix = np.zeros((len(heroes), len(heroes)))
        for attacker, target, amount in game_hits:
            damage_matrix[heroes.index(attacker), heroes.index(target)] += amount
        damage_matrix[:, damage_matrix.sum(axis=0) == 0] = 1
        coefficients = np.eye(len(heroes)) - 0.85 * damage_matrix / damage_matrix.sum(
            axis=0
        )
        impacts = np.linalg.solve(
            coefficients, np.full(len(heroes), 0.15 / len(heroes))
        )
        expected |= {(game, hero): impact for hero, impact in zip(heroes, impacts)}
    actual = {
        row[:2]: row[2] for row in to_sorted_rows(combat.match_impact_rank(spark, data))
    }
    assert actual == pytest.approx(expected, abs=1e-10)


def assert_maximum_likelihood(actual, duels):
    """Assert that each hero's expected wins, including pseudo-duels, equal its wins plus one."""
    wins = Counter(winner for winner, _ in duels)
    losses = Counter(loser for _, loser in duels)
    assert [row[:3] for row in actual] == sorted(
        (h, wins[h], losses[h]) for h in {*wins, *losses}
    )
    ratings = {row[0]: row[3] for row in actual}
    expected_wins = {
        hero: 2 * rating / (rating + 1) for hero, rating in ratings.items()
    }
    for duel in duels:
        for hero in duel:
            expected_wins[hero] += ratings[hero] / (ratings[duel[0]] + ratings[duel[1]])
    assert expected_wins == pytest.approx(
        {hero: wins[hero] + 1 for hero in ratings}, abs=1e-6
    )


def test_ratings_handle_undefeated_hero_and_disconnected_components(spark):
    duels = (
        [("a", "b")] * 5000 + [("b", "c")] * 300 + [("x", "y"), ("y", "x"), ("x", "y")]
    )
    kills_df = spark.createDataFrame(duels, "killer_key string, victim_key string")
    assert_maximum_likelihood(to_sorted_rows(fit_duel_ratings(kills_df)), duels)


def test_ratings_handle_input_exceeding_task_size_limit(spark, tiny_tasks):
    duels = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("b", "a"), ("a", "b")]
    kills_df = spark.createDataFrame(duels, "killer_key string, victim_key string")
    assert_maximum_likelihood(to_sorted_rows(fit_duel_ratings(kills_df)), duels)


def test_match_sample_writes_whole_games_unchanged(spark, data, tmp_path):
    sampled_games = to_sorted_rows(
        matches.match_sample(spark, data, output=str(tmp_path))
    )
    all_games = set()
    for count_idx, feed, query_name in [
        (1, "hero", "hero_messages"),
        (2, "combat", "combat_events"),
    ]:
        game_by_seq = dict(
            to_sorted_rows(get_expected_result(data, query_name), "seq", "game")
        )
        all_games |= set(game_by_seq.values())
        counts = {row[0]: row[count_idx] for row in sampled_games}
        raw_rows = to_sorted_rows(pq.read_table(f"{data}/{feed}_feed.parquet"))
        expected_rows = [row for row in raw_rows if game_by_seq.get(row[0]) in counts]
        assert +Counter(counts) == Counter(game_by_seq[row[0]] for row in expected_rows)
        assert (
            to_sorted_rows(
                spark.read.parquet(f"{tmp_path}/{feed}_feed.parquet").toArrow()
            )
            == expected_rows
        )
    assert 1 <= len(sampled_games)
    assert abs(len(sampled_games) - len(all_games) / 10) <= 1 + 1.5 * math.sqrt(
        len(all_games)
    )


def test_sample_is_deterministic_per_seed_and_never_empty(spark):
    def sample(df, **options):
        return to_sorted_rows(sample_games(df, df.limit(0), **options), "game")

    games_df = spark.range(2000).toDF("game")
    assert (
        sample(games_df) == sample(games_df.repartition(5)) != sample(games_df, seed=1)
    )
    assert len(sample(games_df, fraction=0.0)) == 1
