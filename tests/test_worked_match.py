"""Tests on a small match with expected results computed by hand, independently of the reference SQL."""

import pytest

from lanewatch.jobs import combat, heroes, replays, runs, teams
from tests.support import (
    timestamp_at,
    write_data_dir,
    feed,
    make_damage_line,
    make_initialize_line,
    to_sorted_rows,
    update,
)


@pytest.fixture(scope="module")
def match(tmp_path_factory):
    hero_records = [
        (0, make_initialize_line("Slot0")),
        (10, update("Slot0", health=450)),
        (60, update("Slot0", health=550)),
        (90, make_initialize_line("Slot1", player_id=1, level=3)),
        (120, update("Slot0", level=2)),
        (130, "update/1/ent_unit_hero_Slot0/unknown/9"),
    ]
    combat_records = [
        (0, "1/damage/npc_dota_hero_slot_0/a/501"),
        (120, "1/heal/npc_dota_hero_slot_0/a/30"),
        (120, "1/damage/npc_dota_creep/a/9"),
        (300, "1/damage/npc_dota_hero_slot_0/a/601"),
        (330, "1/damage/npc_dota_hero_slot_0/a/50"),
        (330, "1/damage/npc_dota_hero_slot_0/b/50"),
        (361, "1/damage/npc_dota_hero_slot_0/a/70"),
    ]
    data_dir = tmp_path_factory.mktemp("match")
    return write_data_dir(
        data_dir, hero_feed=feed(hero_records), combat_feed=feed(combat_records)
    )


def test_first_snapshot_gain_is_initial_health_plus_one(spark, match):
    assert to_sorted_rows(heroes.health_gains(spark, match), "seq", "hp_change") == [
        (1, 501),
        (3, 100),
        (4, 501),
    ]


def test_hit_gain_join_includes_both_bounds_of_five_minute_interval(spark, match):
    pairs = to_sorted_rows(combat.hit_gain_pairs(spark, match), "hit_seq", "gain_seq")
    assert pairs == [(1, 1), (4, 1), (4, 3), (5, 3), (6, 3)]


@pytest.mark.parametrize(
    "job", [combat.attack_efficiency_backfill, replays.attack_efficiency_stream]
)
def test_equal_hits_are_grouped_into_one_row_with_doubled_denominator(
    spark, match, job
):
    assert to_sorted_rows(job(spark, match), "event_time", "attack_efficiency") == [
        (timestamp_at(0), 1.0),
        (timestamp_at(300), 1.0),
        (timestamp_at(330), 0.25),
    ]


def test_each_hit_is_counted_in_five_sliding_windows(spark, match):
    expected_totals = [501] * 5 + [701] + [771] * 4 + [70]
    windows = to_sorted_rows(
        combat.damage_windows_merge(spark, match), "window_start", "damage_total"
    )
    assert windows == [
        (timestamp_at(60 * minute), total)
        for minute, total in enumerate(expected_totals, -4)
    ]


def test_streaming_job_does_not_emit_open_windows(spark, match):
    windows = to_sorted_rows(replays.damage_windows_stream(spark, match), "window_end")
    assert windows == [
        (timestamp_at(60),),
        (timestamp_at(120),),
        (timestamp_at(180),),
        (timestamp_at(240),),
    ]


def test_team_level_changes_with_members_and_levels(spark, match):
    levels = to_sorted_rows(
        teams.team_levels_backfill(spark, match), "seq", "total_level", "members"
    )
    assert levels == [(1, 1, 1), (4, 4, 2), (5, 5, 2)]


def test_snapshots_with_equal_attributes_each_set_one_maximum(spark, match):
    maxima_df = heroes.primary_attribute_by_game(spark, match)
    assert to_sorted_rows(maxima_df, "seq", "attribute", "record_value") == [
        (1, "strength", 10),
        (2, "agility", 20),
        (3, "intellect", 30),
        (4, "strength", 10),
    ]


def test_world_position(spark, match):
    positions = to_sorted_rows(
        replays.hero_positions_stream(spark, match), "world_x", "world_y"
    )
    assert positions == [(12810.5, 17387.75)] * 6


def test_result_records_are_serialized_as_json(spark, match):
    assert to_sorted_rows(runs.result_records_encode(spark, match))[1] == (
        2,
        '{"game":1,"name":"ent_unit_hero_Slot0","level":1,"health":450,"xp":0,'
        '"eventTime":"2024-01-01T00:00:10.000Z"}',
    )


def test_team_positions_require_exactly_five_heroes(spark, tmp_path):
    records = [
        (i, make_initialize_line(name, cell_x=i, vec_x=0))
        for i, name in enumerate("EDCBA")
    ]
    records += [
        (5, update("E", cell_x=9)),
        (6, make_initialize_line("F")),
        (7, update("A", cell_x=1)),
    ]
    positions_df = teams.team_positions_by_game(
        spark, write_data_dir(tmp_path, hero_feed=feed(records))
    )
    assert to_sorted_rows(positions_df, "seq", "x1", "x5") == [
        (5, 512, 0),
        (6, 512, 1152),
    ]


def test_kill_is_credited_to_last_hit_within_twenty_seconds(spark, tmp_path):
    hero_records = [(0, make_initialize_line("V")), (100, update("V", life_state=1))]
    hero_records += [(110, update("V", life_state=0)), (200, update("V", life_state=2))]
    hits = [
        (79.999, "early"),
        (80, "helper"),
        (90, "helper"),
        (100, "killer"),
        (100, "v"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        hero_feed=feed(hero_records),
        combat_feed=feed(
            [(time, make_damage_line(attacker, "v", 1)) for time, attacker in hits]
        ),
    )
    credits = to_sorted_rows(
        combat.kill_credits(spark, data_dir), "death_seq", "killer_key", "assists"
    )
    assert credits == [(2, "DOTA_HERO_KILLER", 1), (4, None, 0)]


def test_burst_ties_with_fractional_damage_resolve_to_earliest(spark, tmp_path):
    hits = [
        (0, "a", 0.3),
        (20, "a", 0.1),
        (21, "a", 0.2),
        (40, "a", 0.15),
        (49.999, "a", 0.15),
    ]
    hits += [(0, "b", -1e300), (15, "b", 0.5), (0, "c", 1), (1, "c", 1e300)]
    hits += [(step / 1000, "d", 0.1) for step in range(30_000)]
    records = feed(
        [(time, make_damage_line(hero, "x", amount)) for time, hero, amount in hits]
    )
    bursts_df = combat.burst_damage(
        spark, write_data_dir(tmp_path, combat_feed=records)
    )
    assert [row[2:] for row in to_sorted_rows(bursts_df)] == [
        (timestamp_at(0), 0.3, 1),
        (timestamp_at(15), 0.5, 1),
        (timestamp_at(1), 1e300, 2),
        (timestamp_at(9.999), 1000.0, 10_000),
    ]
