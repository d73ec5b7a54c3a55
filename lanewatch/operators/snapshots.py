"""Reconstruct full hero state from the single-property updates in the hero feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from lanewatch.plans import ordered
from lanewatch.plans.reuse import prepare_for_reuse
from lanewatch.plans.slices import SLICE, Cuts, find_cuts, reuse_cached_samples
from lanewatch.properties import (
    ALL_PROPERTIES_MASK,
    EVENT_ORDER,
    HERO_KEYS,
    PROPERTY_COLUMNS,
)


def hero_snapshots(
    messages: DataFrame,
    columns: Sequence[str] = PROPERTY_COLUMNS,
    previous: Sequence[str] = (),
    per_instant: bool = False,
    *,
    keys: Sequence[str] = HERO_KEYS,
    order: Sequence[str] = EVENT_ORDER,
    cuts: Cuts | None = None,
    tell_slice: bool = False,
) -> DataFrame:
    """Build a hero's state after each message, starting once all of its properties are set.

    Returns ``seq, game, name``, the property ``columns`` and ``event_time``. For each column in
    ``previous``, ``previous_<column>`` is its value in the hero's preceding snapshot, or null in
    the first. These lag columns are computed in the same pass to avoid a second sort.

    A single move arrives as several messages. ``per_instant`` drops the intermediate states and
    keeps only the snapshot after a hero's last message at each timestamp.

    Messages are grouped by ``keys`` and applied in ``order``. Unless ``cuts`` is given, they are
    sampled to detect hot keys. If there are any, ``tell_slice`` adds the ``SLICE`` column.
    """
    known_mask = ordered.all_bits("carried")
    running_aggs = {"known": known_mask} | {
        name: ordered.latest(name) for name in columns
    }
    if previous:
        running_aggs["known_before"] = known_mask.before()
        running_aggs |= {
            f"previous_{name}": ordered.previous(name) for name in previous
        }
    required_columns = dict.fromkeys(
        [*keys, *EVENT_ORDER, "carried", *columns, *previous]
    )
    changes = messages.select(*required_columns)
    cuts = find_hero_cuts(messages, order) if cuts is None else cuts
    # Merging sorts its input, so repartition first to avoid sorting an entire input split.
    changes = (
        _merge_messages_by_timestamp(cuts.spread(changes, keys))
        if per_instant
        else changes
    )
    states = ordered.scan(
        changes, keys, order, cuts, tell_slice=tell_slice, **running_aggs
    )
    return states.filter(col("known") == ALL_PROPERTIES_MASK).selectExpr(
        "seq",
        *HERO_KEYS,
        *columns,
        "event_time",
        *(
            f"if(known_before = {ALL_PROPERTIES_MASK}, previous_{name}, NULL) AS previous_{name}"
            for name in previous
        ),
        *([SLICE] if tell_slice and cuts else []),
    )


def share_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode the property ``columns`` once, for reuse by several snapshot builds in one query."""
    projected = messages.select(*HERO_KEYS, *EVENT_ORDER, "carried", *columns)
    cuts = find_hero_cuts(messages)
    return reuse_cached_samples(
        messages,
        prepare_for_reuse(projected, *HERO_KEYS, balanced=not cuts, tasks=cuts.tasks),
    )


def find_hero_cuts(messages: DataFrame, order: Sequence[str] = EVENT_ORDER) -> Cuts:
    """Find slice boundaries for skewed hero keys, for scans over messages or snapshots."""
    return find_cuts(messages, HERO_KEYS, order)


def find_game_cuts(messages: DataFrame) -> Cuts:
    """Find slice boundaries for skewed game keys, for scans by game or by team."""
    return find_cuts(messages, ["game"], EVENT_ORDER)


def get_final_snapshots(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``game, name`` and ``columns`` from each hero's last snapshot, without a sort."""
    return (
        messages.groupBy(*HERO_KEYS)
        .agg(
            bit_or("carried").alias("known"),
            *(ordered.last_non_null(name, EVENT_ORDER) for name in columns),
        )
        .filter(col("known") == ALL_PROPERTIES_MASK)
        .drop("known")
    )


def _merge_messages_by_timestamp(messages: DataFrame) -> DataFrame:
    """Merge a hero's messages with the same timestamp into one, keeping the highest ``seq``."""
    columns = [name for name in messages.columns if name in PROPERTY_COLUMNS]
    return messages.groupBy(*HERO_KEYS, "event_time").agg(
        F.max("seq").alias("seq"),
        bit_or("carried").alias("carried"),
        *(ordered.last_non_null(name, ["seq"]) for name in columns),
    )
