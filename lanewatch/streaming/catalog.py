"""Registry of streaming jobs: their inputs, transformations and outputs, independent of I/O."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewatch.functions.geometry import world_x, world_y
from lanewatch.functions.times import HOUR, MINUTE, to_interval_string
from lanewatch.operators import damage, decode, fights, selections, teams, territory
from lanewatch.operators.exchanges import CREDIT_HORIZON, GAIN_HORIZON
from lanewatch.operators.heroes import find_health_gains_in_snapshots
from lanewatch.properties import (
    ATTRIBUTE_COLUMNS,
    HERO_KEYS,
    POSITION_COLUMNS,
    PROPERTIES,
    PROPERTY_COLUMNS,
    TEAMS,
)
from lanewatch.sources.replay import Order
from lanewatch.sources.tables import COMBAT_FEED, HERO_FEED
from lanewatch.streaming import exchanges, heroes, reports
from lanewatch.streaming.batches import Batch
from lanewatch.streaming.exchanges import HIT_LATENESS, MESSAGE_LATENESS, Clock
from lanewatch.streaming.job import Output, StreamJob

COMBAT_LATENESS = 2 * MINUTE

_HERO_FIELDS = "seq bigint, game bigint, name string"
_PROPERTY_FIELDS = ", ".join(f"{prop.column} {prop.data_type}" for prop in PROPERTIES)
_SNAPSHOT_SCHEMA = f"{_HERO_FIELDS}, {_PROPERTY_FIELDS}, event_time timestamp"
_COORDINATE_FIELDS = ", ".join(f"{name} double" for name in teams.coordinate_columns())
_EFFICIENCY_OUTPUT = {
    "schema": "game bigint, attacker_key string, event_time timestamp, amount double, "
    "attack_efficiency double",
    "measure": "attack_efficiency",
    "as_records": True,
    "flushes": True,
}
_WINDOW_FIELDS = "window_start timestamp, window_end timestamp"

STREAM_JOBS: dict[str, StreamJob] = {}


def find_job(name: str) -> StreamJob:
    """Return the job registered as ``name``, or raise ``ValueError`` if there is none."""
    if name not in STREAM_JOBS:
        raise ValueError(
            f"unknown job {name!r}; choose one of {', '.join(sorted(STREAM_JOBS))}"
        )
    return STREAM_JOBS[name]


def _register_job(
    *feeds: str,
    order: Order = Order.EVENT_TIME,
    flushes: bool = False,
    carries_heroes: bool = True,
    outputs: tuple[Output, ...] = (),
    **output,
) -> Callable[[Callable], StreamJob]:
    """Return a decorator that registers a job, given ``outputs`` or a single output's fields."""

    def register(build: Callable[..., DataFrame]) -> StreamJob:
        name = build.__name__
        job_outputs = outputs or (Output(name.removesuffix("_stream"), **output),)
        STREAM_JOBS[name] = StreamJob(
            name, feeds, build, job_outputs, order, flushes, carries_heroes
        )
        return STREAM_JOBS[name]

    return register


def _decode_hits(combat_feed: DataFrame) -> DataFrame:
    return damage.hero_hits(decode.combat_events(combat_feed))


def _with_watermark(lateness: timedelta, hits: DataFrame) -> DataFrame:
    return hits.withWatermark("combat_time", to_interval_string(lateness))


@_register_job(HERO_FEED, COMBAT_FEED, **_EFFICIENCY_OUTPUT)
def attack_efficiency_stream(
    batch: Batch,
    *,
    horizon: timedelta = GAIN_HORIZON,
    lateness: timedelta = HIT_LATENESS,
    message_lateness: timedelta = MESSAGE_LATENESS,
) -> DataFrame:
    """Compute each hit's efficiency from its attacker's health gains in the prior five minutes."""
    clock = Clock.before(batch, lateness, message_lateness)
    return exchanges.attack_efficiency(batch, clock, horizon)


@_register_job(HERO_FEED, COMBAT_FEED, order=Order.ARRIVAL, **_EFFICIENCY_OUTPUT)
def attack_efficiency_late_stream(
    batch: Batch,
    *,
    horizon: timedelta = GAIN_HORIZON,
    lateness: timedelta = HIT_LATENESS,
    message_lateness: timedelta = MESSAGE_LATENESS,
) -> DataFrame:
    """Compute attack efficiency, processing both feeds in arrival order."""
    clock = Clock.before(batch, lateness, message_lateness)
    return exchanges.attack_efficiency(batch, clock, horizon, heroes.ARRIVAL_ORDER)


@_register_job(
    HERO_FEED,
    COMBAT_FEED,
    schema="hit_seq bigint, gain_seq bigint, game bigint, attacker_key string, amount double, "
    "combat_time timestamp, hp_change bigint, gain_time timestamp",
    measure="hp_change",
)
def hit_gain_pairs_stream(
    batch: Batch,
    *,
    horizon: timedelta = GAIN_HORIZON,
    lateness: timedelta = HIT_LATENESS,
    message_lateness: timedelta = MESSAGE_LATENESS,
) -> DataFrame:
    """Join each hit to its attacker's recent health gains as soon as both have arrived."""
    return exchanges.hit_gain_pairs(
        batch, Clock.before(batch, lateness, message_lateness), horizon
    )


@_register_job(
    HERO_FEED,
    COMBAT_FEED,
    schema="game bigint, hero_key string, kills bigint, deaths bigint, assists bigint, kda double",
    keys=exchanges.SCORE_KEYS,
    measure="kda",
    flushes=True,
)
def kda_scoreboard_stream(
    batch: Batch,
    *,
    horizon: timedelta = CREDIT_HORIZON,
    lateness: timedelta = HIT_LATENESS,
    message_lateness: timedelta = MESSAGE_LATENESS,
) -> DataFrame:
    """Emit each hero's kills, deaths and assists per game whenever they change."""
    return exchanges.scoreboard(
        batch, Clock.before(batch, lateness, message_lateness), horizon
    )


@_register_job(
    HERO_FEED,
    COMBAT_FEED,
    schema="game bigint, session_start timestamp, session_end timestamp, name string, "
    "team_number int, level int, xp int, damage_dealt double, healing_done double, "
    "abilities bigint, damage_taken double, gold double",
    measure="damage_dealt",
    carries_heroes=False,
)
def match_report_stream(
    batch: Batch, *, gap: timedelta = reports.SESSION_GAP
) -> DataFrame:
    """Emit each hero's final metrics once its match has been inactive for over ten minutes."""
    return reports.build_match_reports(batch, gap)


@_register_job(HERO_FEED, schema="seq bigint, payload string", order=Order.ANY)
def hero_feed_relay(hero_feed: DataFrame) -> DataFrame:
    """Copy the hero feed unchanged."""
    return hero_feed


@_register_job(HERO_FEED, schema=_SNAPSHOT_SCHEMA, measure="health")
def hero_snapshots_stream(batch: Batch) -> DataFrame:
    """Rebuild each hero's full state after every message."""
    return heroes.read_snapshots(batch, PROPERTY_COLUMNS)


@_register_job(
    HERO_FEED, schema=_SNAPSHOT_SCHEMA, measure="health", order=Order.ARRIVAL
)
def hero_snapshots_arrival_stream(batch: Batch) -> DataFrame:
    """Rebuild each hero's full state, applying late messages when they arrive."""
    return heroes.read_snapshots(batch, PROPERTY_COLUMNS, order=heroes.ARRIVAL_ORDER)


@_register_job(
    HERO_FEED,
    schema=f"{_HERO_FIELDS}, level int, health int, xp int, event_time timestamp",
    measure="health",
    as_records=True,
)
def hero_attributes_stream(batch: Batch) -> DataFrame:
    """Emit each hero's level, health and experience after every message."""
    return selections.hero_attributes(
        heroes.read_snapshots(batch, selections.PROGRESS_COLUMNS)
    )


@_register_job(
    HERO_FEED,
    schema=f"{_HERO_FIELDS}, strength float, agility float, intellect float, event_time timestamp",
    measure="strength",
    as_records=True,
)
def team_attributes_stream(batch: Batch, *, team: int = TEAMS[0]) -> DataFrame:
    """Emit the strength, agility and intellect of one team's heroes."""
    snapshots = heroes.read_snapshots(batch, ["team_number", *ATTRIBUTE_COLUMNS])
    return selections.team_attributes(snapshots, team)


@_register_job(HERO_FEED, schema=_SNAPSHOT_SCHEMA, measure="health")
def player_snapshots_stream(batch: Batch, *, player: int = 0) -> DataFrame:
    """Emit full snapshots for one player slot in every game."""
    return selections.filter_player_snapshots(
        heroes.read_snapshots(batch, PROPERTY_COLUMNS), player
    )


@_register_job(
    HERO_FEED,
    schema=f"{_HERO_FIELDS}, world_x float, world_y float, event_time timestamp",
    measure="world_x",
    as_records=True,
)
def hero_positions_stream(batch: Batch) -> DataFrame:
    """Emit each hero's world coordinates after every message."""
    return selections.select_hero_positions(
        heroes.read_snapshots(batch, POSITION_COLUMNS)
    )


@_register_job(
    HERO_FEED,
    outputs=tuple(
        replace(job.outputs[0], as_records=False, where=condition)
        for job, condition in (
            (hero_attributes_stream, "true"),
            (team_attributes_stream, "is_team"),
            (player_snapshots_stream, "is_player"),
            (hero_positions_stream, "true"),
        )
    ),
)
def hero_jobs_fanout_stream(
    batch: Batch, *, team: int = TEAMS[0], player: int = 0
) -> DataFrame:
    """Compute the outputs of four jobs in a single pass over the hero feed."""
    return heroes.read_snapshots(batch, PROPERTY_COLUMNS).withColumns(
        {
            "world_x": world_x(),
            "world_y": world_y(),
            "is_team": col("team_number") == team,
            "is_player": col("player_id") == player,
        }
    )


@_register_job(
    HERO_FEED,
    schema="seq bigint, game bigint, team_number int, total_level bigint, event_time timestamp",
    measure="total_level",
    as_records=True,
)
def team_levels_stream(batch: Batch) -> DataFrame:
    """Emit a team's total level whenever a member appears or changes level."""
    return heroes.compute_team_levels(batch)


@_register_job(
    HERO_FEED,
    schema="seq bigint, name string, attribute string, record_value float",
    measure="record_value",
)
def primary_attribute_stream(batch: Batch) -> DataFrame:
    """Emit each new attribute high for a hero across all games."""
    return heroes.attribute_records(batch, ["name"])


@_register_job(
    HERO_FEED,
    schema=f"{_HERO_FIELDS}, attribute string, record_value float, event_time timestamp",
    measure="record_value",
)
def primary_attribute_by_game_stream(batch: Batch) -> DataFrame:
    """Emit each new attribute high for a hero within its game."""
    return heroes.attribute_records(batch, HERO_KEYS)


@_register_job(
    HERO_FEED,
    schema=f"{_HERO_FIELDS}, hero_key string, hp_change bigint, event_time timestamp",
    measure="hp_change",
)
def health_gains_stream(batch: Batch) -> DataFrame:
    """Emit every increase in a hero's health."""
    return find_health_gains_in_snapshots(
        heroes.read_snapshots(batch, ["health"], previous=["health"])
    )


@_register_job(
    HERO_FEED,
    schema=f"seq bigint, team_number int, event_time timestamp, {_COORDINATE_FIELDS}",
)
def team_positions_stream(batch: Batch) -> DataFrame:
    """Emit the five member positions per team number, without grouping by game."""
    return teams.unpack_positions(heroes.compute_team_positions(batch, ["team_number"]))


@_register_job(
    HERO_FEED,
    schema=f"seq bigint, game bigint, team_number int, event_time timestamp, {_COORDINATE_FIELDS}",
)
def team_positions_by_game_stream(batch: Batch) -> DataFrame:
    """Emit the five member positions per game and team."""
    return teams.unpack_positions(heroes.compute_team_positions(batch))


@_register_job(
    HERO_FEED,
    schema="seq bigint, game bigint, team_number int, event_time timestamp, area double",
    measure="area",
)
def territory_area_stream(batch: Batch) -> DataFrame:
    """Emit the area spanned by each team in each game."""
    return territory.compute_areas(heroes.compute_team_positions(batch))


@_register_job(
    HERO_FEED,
    schema="last_seq bigint, game bigint, name string, silent_since timestamp",
)
def hero_silence_stream(
    hero_feed: DataFrame, *, silence: timedelta = heroes.INACTIVITY_GAP
) -> DataFrame:
    """Emit an alert when a hero has sent no messages for over two minutes."""
    return heroes.detect_inactivity(decode.hero_messages(hero_feed), silence)


@_register_job(
    COMBAT_FEED,
    schema="seq bigint, game bigint, combat_type string, attacker string, target string, "
    "amount double, combat_time timestamp",
    measure="amount",
    order=Order.ANY,
)
def damage_events_stream(combat_feed: DataFrame) -> DataFrame:
    """Filter the combat log to damage events."""
    return damage.filter_damage_events(decode.combat_events(combat_feed))


@_register_job(
    COMBAT_FEED,
    schema=f"{_WINDOW_FIELDS}, game bigint, attacker string, damage_total double, event_time timestamp",
    measure="damage_total",
    as_records=True,
)
def damage_windows_stream(
    combat_feed: DataFrame,
    *,
    window: timedelta = damage.WINDOW_LENGTH,
    slide: timedelta = damage.WINDOW_SLIDE,
    lateness: timedelta = COMBAT_LATENESS,
) -> DataFrame:
    """Emit each hero's final damage total for sliding five-minute windows."""
    return damage.aggregate_sliding_damage(
        _with_watermark(lateness, _decode_hits(combat_feed)), window, slide
    )


@_register_job(
    COMBAT_FEED,
    schema=f"{_WINDOW_FIELDS}, game bigint, attacker string, hits bigint, damage_total double, "
    "event_time timestamp",
    measure="damage_total",
    order=Order.ARRIVAL,
)
def damage_windows_late_stream(
    combat_feed: DataFrame,
    *,
    window: timedelta = damage.WINDOW_LENGTH,
    slide: timedelta = damage.WINDOW_SLIDE,
    lateness: timedelta = COMBAT_LATENESS,
) -> DataFrame:
    """Emit sliding damage totals and on-time hit counts, processing the feed in arrival order."""
    return damage.aggregate_sliding_damage(
        _with_watermark(lateness, _decode_hits(combat_feed)), window, slide
    )


@_register_job(
    COMBAT_FEED,
    schema=f"{_WINDOW_FIELDS}, attacker string, damage_total double",
    keys=("window_start", "attacker"),
    measure="damage_total",
)
def hourly_damage_stream(
    combat_feed: DataFrame,
    *,
    window: timedelta = HOUR,
    lateness: timedelta = COMBAT_LATENESS,
) -> DataFrame:
    """Emit each hero's running hourly damage total after every micro-batch that updates it."""
    return damage.aggregate_tumbling_damage(
        _with_watermark(lateness, _decode_hits(combat_feed)), window
    )


@_register_job(
    COMBAT_FEED,
    schema="game bigint, fight_start timestamp, fight_end timestamp, hits bigint, "
    "heroes bigint, damage_total double",
    measure="damage_total",
)
def team_fights_stream(
    combat_feed: DataFrame, *, lateness: timedelta = COMBAT_LATENESS
) -> DataFrame:
    """Emit each session of hero-on-hero damage in a game once the session closes."""
    return fights.detect_team_fights(
        _with_watermark(
            lateness, damage.filter_hero_vs_hero_hits(_decode_hits(combat_feed))
        )
    )


@_register_job(
    COMBAT_FEED,
    schema="record_time timestamp, payload string, seq bigint",
    flushes=True,
)
def combat_dedup_stream(
    combat_feed: DataFrame, *, lateness: timedelta = COMBAT_LATENESS
) -> DataFrame:
    """Deduplicate the combat log by record time and payload."""
    # Unlike dropDuplicates, an aggregation collapses duplicates before the shuffle. The
    # end-of-replay sentinel (null seq) must advance the watermark, so it is filtered out last.
    return (
        combat_feed.filter("payload IS NOT NULL")
        .withWatermark("record_time", to_interval_string(lateness))
        .groupBy("record_time", "payload")
        .agg(F.min("seq").alias("seq"))
        .filter("seq IS NOT NULL")
    )
