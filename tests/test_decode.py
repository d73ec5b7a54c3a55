"""Tests for feed line decoding. The malformed lines are synthetic test data."""

import pytest

from lanewatch.jobs import combat, feeds, heroes
from lanewatch.operators.decode import RejectedRecordsError
from lanewatch.sources.commits import read_published
from tests.support import (
    write_data_dir,
    feed,
    make_damage_line,
    make_initialize_line,
    to_sorted_rows,
    update,
)

HERO_LINE_CASES = {
    None: "null_payload",
    "": "too_short",
    "/////": "too_short",
    "initialize/1": "too_short",
    "initialize/1//": "too_short",
    "initialize/1/n": None,
    "Initialize/1/n": "too_short",
    "update/1/n/m_iHealth/": "too_short",
    "update/x/n/m_iHealth": "too_short",
    "update/1.0/n/m_iHealth/x": "bad_game",
    "update/ 1/n/m_iHealth/1": "bad_game",
    "update/1\n/n/m_iHealth/1": "bad_game",
    "update/١/n/m_iHealth/1": "bad_game",
    "update/9223372036854775808/n/k/v": "bad_game",
    "update/-9223372036854775808/n/k/v": None,
    "/+007//m_iHealth/+05": None,
    "update/1/n/m_iHealth/2147483648": "bad_number",
    "update/1/n/m_iHealth/1.0": "bad_number",
    "update/1/n/m_iHealth/1\n": "bad_number",
    "update/1/n/m_iHealth//more": "bad_number",
    "update/1/n/m_iHealth/1/m_iHealth/x": None,
    "update/1/n/m_ihealth/x": None,
    "update/1/n/m_flAgility/1e39": "bad_number",
    "update/1/n/m_flAgility/NaN": "bad_number",
    "update/1/n/m_flAgility/1f": "bad_number",
    "update/1/n/m_flAgility/.5": "bad_number",
    "update/1/n/m_flAgility/-1.5E-99": None,
    "initialize/1/n/m_iHealth/x/m_iHealth/1": None,
    "initialize/1/n/m_iHealth/1/m_iHealth/x": "bad_number",
    "initialize/1/n/m_iHealth/1/m_iHealth/": None,
    "initialize/1/n/title/m_iHealth/x/y": None,
}


def test_hero_lines_are_decoded_or_rejected_with_first_failure_reason(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, hero_feed=feed([(0, line) for line in HERO_LINE_CASES])
    )
    rejected = dict(
        to_sorted_rows(feeds.feed_rejects(spark, data_dir), "payload", "reason")
    )
    assert rejected == {
        line: reason for line, reason in HERO_LINE_CASES.items() if reason
    }
    valid_seqs = [
        (seq,) for seq, reason in enumerate(HERO_LINE_CASES.values(), 1) if not reason
    ]
    assert to_sorted_rows(feeds.hero_messages(spark, data_dir), "seq") == valid_seqs


def test_keeps_last_value_per_key_and_drops_trailing_key_without_value(spark, tmp_path):
    lines = [
        "initialize/1/n/a/1//2/m_iHealth/3/a//b",
        "set/1/n/a/1/b/2",
        "initialize/1/n/a",
    ]
    data_dir = write_data_dir(tmp_path, hero_feed=feed([(0, line) for line in lines]))
    changes_df = feeds.hero_property_changes(spark, data_dir)
    assert to_sorted_rows(
        changes_df, "seq", "property", "property_value", "is_known"
    ) == [
        (1, "", "2", False),
        (1, "a", "", False),
        (1, "m_iHealth", "3", True),
        (2, "a", "1", False),
    ]
    counts = to_sorted_rows(
        feeds.hero_messages(spark, data_dir), "seq", "property_count"
    )
    assert counts == [(1, 3), (2, 1), (3, 0)]


def test_invalid_amounts_become_null_without_dropping_rows(spark, tmp_path):
    amounts = {
        "5": 5,
        "-2.5e1": -25,
        "1e309": None,
        "NaN": None,
        " 5": None,
        "0x1F": None,
    }
    data_dir = write_data_dir(
        tmp_path,
        combat_feed=feed([(0, make_damage_line("a", "b", a)) for a in amounts]),
    )
    events_df = feeds.combat_events(spark, data_dir)
    assert to_sorted_rows(events_df, "seq", "amount") == list(
        enumerate(amounts.values(), 1)
    )


def test_normalizes_hero_names_to_keys(spark, tmp_path):
    expected_keys = {
        "npc_dota_hero_brell_tiller": "DOTA_HERO_BRELLTILLER",
        "npc_dota_hero__a__b_": "DOTA_HERO_AB",
        "npc_dota_hero_straße_ölm": "DOTA_HERO_STRASSEÖLM",
        "npc_dota_hero": "DOTA_HERO_",
        "npc_dota_heroic_statue": "DOTA_HERO_STATUE",
    }
    attackers = [*expected_keys, "npc-dota-hero-a", "NPC_DOTA_HERO_A"]
    data_dir = write_data_dir(
        tmp_path, combat_feed=feed([(0, f"1/damage/{a}/t/1") for a in attackers])
    )
    assert (
        dict(
            to_sorted_rows(
                combat.hero_hits(spark, data_dir), "attacker", "attacker_key"
            )
        )
        == expected_keys
    )


def test_snapshots_require_complete_state_and_merge_initialize_messages(
    spark, tmp_path
):
    without_health = make_initialize_line("A").replace("/m_iHealth/500", "")
    records = [
        (0, update("A", health=7)),
        (1, without_health),
        (2, "initialize/1/ent_unit_hero_A/m_iCurrentLevel/4"),
        (3, update("B", health=1)),
    ]
    snapshots_df = heroes.hero_snapshots(
        spark, write_data_dir(tmp_path, hero_feed=feed(records))
    )
    assert to_sorted_rows(snapshots_df, "seq", "level", "health") == [
        (2, 1, 7),
        (3, 4, 7),
    ]


def test_game_and_name_composite_keys_do_not_collide(spark, tmp_path):
    init_line = make_initialize_line("", game=1).replace("ent_unit_hero_", "2x")
    data_dir = write_data_dir(
        tmp_path, hero_feed=feed([(0, init_line), (1, "update/12/x/m_iHealth/1")])
    )
    assert to_sorted_rows(heroes.hero_snapshots(spark, data_dir), "game", "name") == [
        (1, "2x")
    ]


def test_strict_mode_fails_only_on_rejects_and_still_writes_quarantine(spark, tmp_path):
    valid_dir = write_data_dir(
        tmp_path / "clean", combat_feed=feed([(0, make_damage_line("a", "b", 1))])
    )
    assert feeds.feed_rejects(spark, valid_dir, strict=True).count() == 0
    malformed_dir = write_data_dir(
        tmp_path / "dirty", combat_feed=feed([(0, "1/damage")])
    )
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(RejectedRecordsError, match="combat too_short: 1"):
        feeds.feed_rejects(spark, malformed_dir, output=quarantine_dir, strict=True)
    assert to_sorted_rows(read_published(spark, quarantine_dir), "payload") == [
        ("1/damage",)
    ]


@pytest.mark.parametrize(
    "job, rejected",
    [
        (feeds.hero_messages, "h"),
        (heroes.hero_snapshots, "h"),
        (feeds.combat_events, "c"),
    ],
)
def test_decoding_jobs_quarantine_rejects_from_their_own_feed(
    spark, tmp_path, job, rejected
):
    data_dir = write_data_dir(
        tmp_path / "data",
        hero_feed=feed([(0, make_initialize_line("A")), (0, "h")]),
        combat_feed=feed([(0, make_damage_line("a", "b", 1)), (0, "c")]),
    )
    quarantine_dir = str(tmp_path / "quarantine")
    assert job(spark, data_dir, quarantine=quarantine_dir).count() == 1
    assert to_sorted_rows(read_published(spark, quarantine_dir), "payload") == [
        (rejected,)
    ]
