"""Streaming hero and team operators: batch plans seeded with state from earlier micro-batches.

Messages are sorted within a micro-batch but applied in arrival order across micro-batches. Late
messages are never dropped. Results match the backfills when the feed arrives in event-time order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, session_window, struct, unix_micros, when

from lanewatch.functions.times import (
    MINUTE,
    floor_time,
    to_interval_string,
    to_micros,
    shift_time,
)
from lanewatch.operators import decode, heroes, teams
from lanewatch.operators.snapshots import find_game_cuts, find_hero_cuts, hero_snapshots
from lanewatch.plans import ordered
from lanewatch.plans.reuse import ZSTD_WRITE_OPTIONS, materialize
from lanewatch.plans.slices import Cuts
from lanewatch.properties import (
    ATTRIBUTE_COLUMNS,
    EVENT_ORDER,
    HERO_KEYS,
    TEAM_KEYS,
    TEAM_SIZE,
)
from lanewatch.session import run_concurrently
from lanewatch.sources.tables import HERO_FEED
from lanewatch.streaming.batches import Batch, drop_seed_rows

ARRIVAL_ORDER = ("seq",)
INACTIVITY_GAP = 2 * MINUTE


def read_messages(batch: Batch, columns: Sequence[str]) -> DataFrame:
    """Decode and materialize the batch's hero messages with the given property ``columns``."""
    messages = decode.hero_messages(batch.feed(HERO_FEED))
    return materialize(
        messages.select(*HERO_KEYS, *EVENT_ORDER, "carried", *columns),
        ZSTD_WRITE_OPTIONS,
    )


def update_hero_state(
    batch: Batch,
    messages: DataFrame,
    columns: Sequence[str],
    previous: Sequence[str] = (),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Apply the batch's ``messages`` to the stored hero state and return their snapshots.

    Each hero's state is stored as a single message that merges all of its updates so far.
    """
    timestamped = messages.withColumn("heard_at", col("event_time"))
    prior_state, cuts = run_concurrently(
        messages.sparkSession,
        lambda: batch.recall(
            "heroes", HERO_KEYS, timestamped.drop(*EVENT_ORDER).schema, messages
        ),
        lambda: find_hero_cuts(messages, order),
    )
    seeded, keys, retention_filter = (
        timestamped.unionByName(prior_state, allowMissingColumns=True),
        HERO_KEYS,
        "true",
    )
    state_input = seeded
    if (gap := batch.forget_after) is not None:
        if gap and tuple(order) == EVENT_ORDER:
            state_input = _merge_messages_by_period(
                timestamped, columns, gap
            ).unionByName(prior_state, allowMissingColumns=True)
        seeded, state_input = (
            _sessionize(df, order, cuts, gap) for df in (seeded, state_input)
        )
        keys, cuts = (*HERO_KEYS, "stint"), cuts.in_place()
        if (
            max_event_micros := messages.agg(F.max(unix_micros("event_time"))).first()[
                0
            ]
        ) is not None:
            retention_filter = (
                f"unix_micros(heard_at) >= {max_event_micros - to_micros(gap)}"
            )
    batch.remember(
        "heroes",
        HERO_KEYS,
        _build_state_rows(state_input, keys, columns, order),
        retention_filter,
    )
    snapshots = hero_snapshots(
        seeded, columns, previous, keys=keys, order=order, cuts=cuts
    )
    return drop_seed_rows(snapshots)


def read_snapshots(
    batch: Batch, columns: Sequence[str], **options: Sequence[str]
) -> DataFrame:
    """Read the batch's hero messages and return the snapshots from :func:`update_hero_state`."""
    return update_hero_state(batch, read_messages(batch, columns), columns, **options)


def attribute_records(batch: Batch, keys: Sequence[str]) -> DataFrame:
    """Return snapshots that set a new high per ``keys``, with ``attribute`` and ``record_value``."""
    messages = read_messages(batch, ATTRIBUTE_COLUMNS)
    schema = f"{messages.select(*keys).schema.toDDL()}, record_value float"
    prior_highs = batch.recall("records", keys, schema, messages).select(
        *keys, *(col("record_value").alias(name) for name in ATTRIBUTE_COLUMNS)
    )
    seeded = update_hero_state(batch, messages, ATTRIBUTE_COLUMNS).unionByName(
        prior_highs, True
    )
    new_highs = materialize(drop_seed_rows(heroes.find_attribute_highs(seeded, keys)))
    max_value = F.max("record_value").alias("record_value")
    batch.remember("records", keys, new_highs.groupBy(*keys).agg(max_value))
    return new_highs


def compute_team_levels(batch: Batch) -> DataFrame:
    """Compute a team's ``total_level`` whenever a member appears or changes level."""
    member_keys = (*TEAM_KEYS, "name")
    columns = teams.LEVEL_COLUMNS
    messages = read_messages(batch, columns)
    changes = materialize(
        teams.filter_level_changes(
            update_hero_state(batch, messages, columns, previous=columns)
        )
    )
    levels = changes.groupBy(*member_keys).agg(
        ordered.last_non_null("level", EVENT_ORDER)
    )
    batch.remember("members", member_keys, levels)
    seeded = changes.unionByName(
        batch.recall("members", member_keys, levels.schema, messages), True
    )
    return drop_seed_rows(teams.compute_level_totals(seeded, find_game_cuts(messages)))


def compute_team_positions(batch: Batch, keys: Sequence[str] = TEAM_KEYS) -> DataFrame:
    """Return ``positions``, ordered by member name, after each snapshot of a five-member team."""
    member_keys = (*keys, "name")
    messages = read_messages(batch, teams.MEMBER_POSITION_COLUMNS)
    positions = teams.to_member_positions(
        update_hero_state(batch, messages, teams.MEMBER_POSITION_COLUMNS)
    )
    positions = materialize(positions.select(*member_keys, *EVENT_ORDER, "x", "y"))
    prior_state = batch.recall(
        "members", member_keys, positions.drop(*EVENT_ORDER).schema, positions
    )
    seeded = positions.unionByName(prior_state, allowMissingColumns=True)
    # Store one extra member so that an oversized team's output stays suppressed in later batches.
    latest_position = F.max(struct(*EVENT_ORDER, "x", "y")).alias("last")
    members = teams.get_first_members(
        seeded, keys, EVENT_ORDER, TEAM_SIZE + 1, latest_position
    )
    updated_members = drop_seed_rows(members.select(*member_keys, "last.*"))
    batch.remember("members", member_keys, updated_members.drop(*EVENT_ORDER))
    return drop_seed_rows(teams.compute_full_team_positions(seeded, keys))


def detect_inactivity(
    messages: DataFrame, max_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Emit an alert for each hero's last message before a gap longer than ``max_gap``.

    A hero's messages form a session window, which Spark emits and evicts once the watermark passes.
    The watermark delay is one millisecond so that a gap of exactly ``max_gap`` triggers no alert.
    """
    return (
        messages.select(*HERO_KEYS, *EVENT_ORDER)
        .withWatermark("event_time", "1 millisecond")
        .groupBy(*HERO_KEYS, session_window("event_time", to_interval_string(max_gap)))
        .agg(F.max(struct(*EVENT_ORDER)).alias("last"))
        .selectExpr(
            "last.seq AS last_seq", *HERO_KEYS, "last.event_time AS silent_since"
        )
    )


def _sessionize(
    df: DataFrame, order: Sequence[str], cuts: Cuts, gap: timedelta
) -> DataFrame:
    """Add ``stint``, a session ID that increments after a hero is inactive for more than ``gap``."""
    df = ordered.scan(
        df, HERO_KEYS, order, cuts, heard_before=ordered.maximum("heard_at").before()
    )
    is_new_session = col("event_time") > shift_time("heard_before", gap)
    return ordered.scan(
        df, HERO_KEYS, order, cuts, stint=ordered.total(when(is_new_session, 1))
    )


def _merge_messages_by_period(
    messages: DataFrame, columns: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each hero's messages per period of length ``gap``, which cannot span two sessions."""
    return (
        messages.groupBy(*HERO_KEYS, floor_time("event_time", gap).alias("period"))
        .agg(F.min("event_time").alias("event_time"), *_merged(columns, EVENT_ORDER))
        .drop("period")
    )


def _merged(columns: Sequence[str], order: Sequence[str]) -> list[Column]:
    """Return aggregates that merge messages, keeping each property's last non-null value."""
    return [
        F.max("seq").alias("seq"),
        bit_or("carried").alias("carried"),
        *(ordered.last_non_null(name, order) for name in columns),
        F.max("heard_at").alias("heard_at"),
    ]


def _build_state_rows(
    seeded: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build a state row from the latest session of each hero that has a new message."""
    state_columns = ["carried", *columns, "heard_at"]
    updates = drop_seed_rows(seeded.groupBy(*keys).agg(*_merged(columns, order)))
    if "stint" in keys:
        latest_session = F.max(struct("stint", *state_columns)).alias("last")
        updates = (
            updates.groupBy(*HERO_KEYS).agg(latest_session).select(*HERO_KEYS, "last.*")
        )
    return updates.select(*HERO_KEYS, *state_columns)
