"""Generators for small random tables with many edge cases. All data is synthetic, including
the deliberately corrupted lines and records.

Timestamps are coarse-grained, so ties and exact boundary values are common, and they span midnight.
Positions lie on a small grid around the origin, so many are identical or collinear. The data is
skewed: one game has half of the rows, and one of its heroes has half of those.
"""

import json
from random import Random

from tests.support import timestamp_at, make_damage_line, make_initialize_line, update

# Above 2**53, where a cast to double would lose precision and make adjacent values collide.
FIRST_SEQ = 2**62 + 1

_GAMES = (1, 1, 1, 1, 1, 5, 10, -3, 7, 2**63 - 1)
_HEROES = (
    "AbCd",
    "Ab_Cd",
    "Ölm",
    "straße",
    "😀",
    "ｚ",
    'q"uo\\te\t',
    "",
    "Wren",
    "Yew",
    "Extra",
)
_VALUES = {
    "player_id": (0, 1),
    "level": (-1, -1, 0, 1, 2, 3, 2**31 - 1),
    "xp": (0, 5, 70, -(2**31), 2**31 - 1),
    "health": (-5, -1, 0, 100, 150, 200, 2**31 - 1, -(2**31)),
    "life_state": (0, 0, 0, 1, 2),
    "cell_x": (-2, -1, 0, 1, 2),
    "cell_y": (254, 255, 256, 257, 258),
    "vec_x": (0, 0, 0, "-0.0", 64),
    "vec_y": (0, 0, 0, "6.4e1"),
    "strength": (-1, 0, 0.1, 5, 10, 12.5, 20),
    "agility": (0, 10, 15, 20, "20.0000001", 25),
    "intellect": (0, 20, 30, 31, 32, "3e38"),
}
_AMOUNTS = (
    1,
    10,
    10,
    "1e1",
    "10.0",
    25.5,
    0,
    "-0",
    -20,
    "lots",
    "1e999",
    ".5",
    "5.",
    " 5",
)
_MALFORMED_PAYLOADS = (
    None,
    "",
    "/////",
    "update/1",
    "1/damage",
    "x/y/z/m_iHealth/1",
    "initialize/1/Bare",
)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table except ``xml_files``."""
    rng = Random(seed)
    return {
        "hero_feed": _simulate_feed_delivery(rng, _make_hero_records(rng)),
        "combat_feed": _simulate_feed_delivery(rng, _make_combat_records(rng)),
        "output_feed": _simulate_feed_delivery(rng, _make_result_records(rng)),
        "run_events": _make_run_events(rng),
        "match_outcomes": [
            (1, 2),
            (1, 2),
            (5, 3),
            (10, None),
            (-3, 4),
            (7, 3),
            (99, 2),
        ],
    }


def _random_time(rng: Random, span_seconds: int = 900) -> float:
    return rng.randrange(-300, span_seconds - 300, 5) + rng.choice(
        (0, 0, 0, 0, 0, 0.001, -0.001)
    )


def _random_hero(rng: Random, game: int) -> str:
    if game == 1 and rng.random() < 0.5:
        return _HEROES[0]
    return rng.choice(_HEROES if game == 7 else _HEROES[:10])


def _corrupt_line(rng: Random, line: str) -> str | None:
    if rng.random() > 0.1:
        return line
    truncated = line[: rng.randrange(len(line))]
    return rng.choice(
        (truncated, line + "//", line + "/m_iHealth", line + "x", *_MALFORMED_PAYLOADS)
    )


def _make_hero_records(rng: Random) -> list[tuple]:
    def sample_values(*names: str) -> dict:
        return {name: rng.choice(_VALUES[name]) for name in names}

    records = []
    for game in sorted(set(_GAMES)):
        for slot, hero in enumerate(_HEROES if game == 7 else _HEROES[:10]):
            line = make_initialize_line(
                hero, game, team_number=2 + slot % 2, **sample_values(*_VALUES)
            )
            records.append((_random_time(rng, 700 if hero == "Extra" else 60), line))
    for _ in range(2500):
        game = rng.choice(_GAMES)
        change = sample_values(
            rng.choice([*_VALUES, "health", "life_state", "cell_x", "cell_y"])
        )
        if game in (10, -3) and rng.random() < 0.01:
            change = {"team_number": rng.choice((2, 3, 4))}
        records.append(
            (
                _random_time(rng),
                _corrupt_line(rng, update(_random_hero(rng, game), game, **change)),
            )
        )
    return records


def _make_combat_records(rng: Random) -> list[tuple]:
    records = []
    for _ in range(900):
        game = rng.choice((*_GAMES, 44))
        attacker = _random_hero(rng, game).lower()
        target = _random_hero(rng, game).lower()
        line = make_damage_line(attacker, target, rng.choice(_AMOUNTS), game)
        if rng.random() < 0.15:
            replacement = rng.choice(
                (("damage", "heal"), ("npc_dota_hero_", "npc_unit_"))
            )
            line = (
                line.replace(*replacement, 1)
                if rng.random() < 0.5
                else line.replace(*replacement)
            )
        records.append((_random_time(rng, 1100), _corrupt_line(rng, line)))
    return records


def _make_result_records(rng: Random) -> list[tuple]:
    records = []
    for _ in range(400):
        event_time = timestamp_at(_random_time(rng)).isoformat() + rng.choice(
            ("Z", "Z", "+01:00", "-03:30", "")
        )
        record = {
            "game": rng.choice((3, "4", "+5", "x", 2**63, 1.5, None)),
            rng.choice(("name", "attacker", "attackerName")): rng.choice(("é", "", 7)),
            rng.choice(("level", "worldX", "Level")): rng.choice(
                (1, -2.5, 1e30, "3", [1])
            ),
            "eventTime": rng.choice(
                (event_time, event_time, event_time, "2024-02-30T00:00:00Z", None, 5)
            ),
        }
        payload = json.dumps(record)
        malformed_payloads = (
            None,
            "",
            "null",
            "[]",
            payload[:-1],
            payload + "x",
            f"[{payload}]",
        )
        records.append(
            (_random_time(rng), rng.choice((*[payload] * 30, *malformed_payloads)))
        )
    return records


def _make_run_events(rng: Random) -> list[tuple]:
    events = []
    for run_id in range(40):
        job = rng.choice(("a", "a", "a", "B", None))
        start = rng.randrange(5) * 100
        events += [(run_id, job, "started", timestamp_at(start), None)] * rng.choice(
            (0, 1, 1, 1, 2)
        )
        end_time = timestamp_at(start + rng.choice((0, -1, 50, 60, 70, 80)))
        events += [(run_id, job, "terminated", end_time, 9)] * rng.choice(
            (0, 1, 1, 1, 1)
        )
        for _ in range(150 if run_id == 1 else rng.randrange(7)):
            event_time = timestamp_at(
                start + rng.randrange(300 if run_id == 1 else 12) ** 2 / 1000
            )
            job_name = rng.choice((job, job, None, "z"))
            events.append(
                (
                    run_id,
                    job_name,
                    "progress",
                    event_time,
                    rng.choice((None, 0, 10, 10, 7000)),
                )
            )
    return events


def _simulate_feed_delivery(rng: Random, records: list[tuple]) -> list[tuple]:
    """Build feed rows with duplicate and late records, offset gaps and duplicate offsets."""
    records = records + rng.sample(records, len(records) // 20)
    records.sort(key=lambda record: record[0] + rng.choice((*[0] * 20, 10, 120, 500)))
    rows, offset = [], 0
    for seq, (seconds, payload) in enumerate(records, FIRST_SEQ):
        offset += rng.choice((*[1] * 30, 0, 4))
        shard = int(rng.random() < 0.05)
        record_key = rng.choice((None, 1, 1, 1, 2, 3, 77))
        rows.append((seq, shard, offset, record_key, timestamp_at(seconds), payload))
    rng.shuffle(rows)
    return rows
