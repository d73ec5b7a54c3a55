"""Per-hero metrics: health gains, levels, lives, movement and attribute highs.

Functions that take ``messages`` expect the output of ``decode.hero_messages`` and
reconstruct only the properties they need.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    max_by,
    row_number,
    struct,
    when,
)

from lanewatch.functions.geometry import distance, world_point
from lanewatch.functions.names import hero_key
from lanewatch.functions.times import MINUTE, millis_between
from lanewatch.operators.snapshots import find_hero_cuts, hero_snapshots
from lanewatch.plans import ordered
from lanewatch.plans.sizes import repartition_for_tasks
from lanewatch.plans.slices import SLICE
from lanewatch.properties import (
    ALIVE,
    ATTRIBUTE_COLUMNS,
    EVENT_ORDER,
    HERO_KEYS,
    INITIAL_HEALTH,
    POSITION_COLUMNS,
)

STEP_COLUMNS = ("life_state", *POSITION_COLUMNS)


def health_change(initial_health: int = INITIAL_HEALTH) -> Column:
    """Return ``health`` minus ``previous_health``, which defaults to ``initial_health``."""
    return expr(f"bigint(health) - coalesce(previous_health, {initial_health})")


def is_death() -> Column:
    """Return whether the hero was alive in the previous snapshot and no longer is."""
    return expr(f"previous_life_state = {ALIVE} AND life_state != {ALIVE}")


def health_gains(
    messages: DataFrame, initial_health: int = INITIAL_HEALTH
) -> DataFrame:
    """Return every health increase, comparing a hero's first snapshot to ``initial_health``."""
    return find_health_gains_in_snapshots(
        hero_snapshots(messages, ["health"], previous=["health"]), initial_health
    )


def find_health_gains_in_snapshots(
    snapshots: DataFrame, initial_health: int = INITIAL_HEALTH
) -> DataFrame:
    """Like :func:`health_gains`, for snapshots with ``health`` and ``previous_health``."""
    return snapshots.select(
        "seq",
        *HERO_KEYS,
        hero_key("name").alias("hero_key"),
        health_change(initial_health).alias("hp_change"),
        "event_time",
    ).filter("hp_change > 0")


def find_deaths(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the snapshots in which a hero dies, with the given property ``columns``."""
    snapshots = hero_snapshots(
        messages, ["life_state", *columns], previous=["life_state"]
    )
    return snapshots.filter(is_death()).select(
        "seq", *HERO_KEYS, *columns, "event_time"
    )


def build_level_history(messages: DataFrame) -> DataFrame:
    """Return one row per contiguous interval that a hero spent at the same level."""
    return _group_consecutive_snapshots(
        messages, "level", label=lambda level: level
    ).selectExpr(
        "start.seq AS first_seq",
        *HERO_KEYS,
        "label AS level",
        "start.event_time AS valid_from",
        "next_start.event_time AS valid_to",
        "start.xp AS xp_at_start",
        "snapshots",
    )


def build_life_intervals(messages: DataFrame) -> DataFrame:
    """Return one row per life, from the hero's first snapshot alive to its death, if any."""
    # Alive and dead intervals alternate, so every second interval is a life.
    return (
        _group_consecutive_snapshots(
            messages, "life_state", label=lambda state: state == ALIVE
        )
        .filter("label")
        .selectExpr(
            *HERO_KEYS,
            "int((stretch + 1) div 2) AS life_no",
            "start.event_time AS born_at",
            "next_start.seq AS death_seq",
            "next_start.event_time AS died_at",
            "bigint(final_xp) - start.xp AS xp_gained",
        )
    )


def _group_consecutive_snapshots(
    messages: DataFrame, column: str, label: Callable[[Column], Column]
) -> DataFrame:
    """Collapse a hero's consecutive snapshots with equal ``label(column)`` into one interval."""
    current_label = label(col(column))
    previous_label = label(col(f"previous_{column}"))
    flagged = hero_snapshots(messages, [column, "xp"], previous=[column]).select(
        *HERO_KEYS,
        *EVENT_ORDER,
        "xp",
        current_label.alias("label"),
        (~current_label.eqNullSafe(previous_label)).cast("bigint").alias("starts"),
    )
    snapshot = struct(*EVENT_ORDER, "xp")
    cuts = find_hero_cuts(messages)
    numbered = ordered.scan(
        flagged,
        HERO_KEYS,
        EVENT_ORDER,
        cuts,
        tell_slice=True,
        stretch=ordered.total("starts"),
    )
    interval_keys = (*HERO_KEYS, "stretch", "label")
    intervals = numbered.groupBy(*interval_keys, *([SLICE] if cuts else [])).agg(
        F.min(snapshot).alias("start"),
        F.max(snapshot)["xp"].alias("final_xp"),
        count("*").alias("snapshots"),
    )
    if cuts:
        # An interval may span several slices, so merge its per-slice partial aggregates.
        partials = repartition_for_tasks(intervals, cuts.tasks, *interval_keys)
        intervals = partials.groupBy(*interval_keys).agg(
            F.min("start").alias("start"),
            max_by("final_xp", SLICE).alias("final_xp"),
            F.sum("snapshots").alias("snapshots"),
        )
    intervals = intervals.select("*", *(f"start.{name}" for name in EVENT_ORDER))
    next_start = ordered.previous("start")
    return ordered.scan(
        intervals, HERO_KEYS, EVENT_ORDER, cuts, backwards=True, next_start=next_start
    )


def compute_movement_steps(messages: DataFrame) -> DataFrame:
    """Return the ``length`` and ``duration_ms`` of each hero's step ending at each timestamp.

    ``length`` is null unless the hero is alive at both ends, so respawns don't count as movement.
    """
    lag_columns = [*STEP_COLUMNS, "event_time"]
    snapshots = hero_snapshots(messages, STEP_COLUMNS, lag_columns, per_instant=True)
    stayed_alive = expr(f"life_state = {ALIVE} AND previous_life_state = {ALIVE}")
    return snapshots.select(
        *HERO_KEYS,
        "event_time",
        when(stayed_alive, distance(world_point("previous_"), world_point())).alias(
            "length"
        ),
        millis_between("previous_event_time", "event_time").alias("duration_ms"),
    )


def distance_travelled(messages: DataFrame) -> DataFrame:
    """Compute each hero's total distance, longest step and move count while alive."""
    return (
        compute_movement_steps(messages)
        .fillna({"length": 0.0})
        .groupBy(*HERO_KEYS)
        .agg(
            F.sum("length").alias("distance"),
            F.max("length").alias("longest_step"),
            count_if(col("length") > 0).alias("moves"),
        )
    )


def position_heatmap(
    messages: DataFrame, tile_size: int = 512, max_dwell: timedelta = 2 * MINUTE
) -> DataFrame:
    """Aggregate the dwell time of living heroes by team and map tile, across games.

    Dwell time is the gap to the hero's next snapshot. Gaps over ``max_dwell`` are treated as
    missing data and excluded.
    """
    snapshots = hero_snapshots(
        messages,
        [],
        previous=["life_state", "team_number", *POSITION_COLUMNS, "event_time"],
    )
    point = world_point("previous_")
    tile_keys = ["team_number", "tile_x", "tile_y"]
    tiles = (
        snapshots.filter(col("previous_life_state") == ALIVE)
        .select(
            "game",
            col("previous_team_number").alias("team_number"),
            floor(point["x"] / tile_size).alias("tile_x"),
            floor(point["y"] / tile_size).alias("tile_y"),
            millis_between("previous_event_time", "event_time").alias("dwell_ms"),
        )
        .filter(col("dwell_ms").between(1, max_dwell // timedelta(milliseconds=1)))
        .groupBy(*tile_keys)
        .agg(F.sum("dwell_ms").alias("dwell_ms"), count_distinct("game").alias("games"))
    )
    # Each window partition has only one row per map tile, regardless of the number of games.
    team_total = F.sum("dwell_ms").over(Window.partitionBy("team_number"))
    return tiles.withColumn("share", col("dwell_ms") / team_total)


def find_attribute_highs(
    snapshots: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the snapshots that set a new high per key, with ``attribute`` and ``record_value``.

    Each high depends on the previous one, so this is a fold rather than a running maximum. It can
    still be distributed, because omitting snapshots can only lower the current high: a snapshot
    that sets no high in a subset of a key's history sets none in the full history. Each partition
    is folded locally first, and only the remaining snapshots are shuffled by key.
    """
    # Snapshots with identical attributes set a new high at most once per attribute. Drop excess
    # duplicates per hero, or per slice if that column is present, as those rows are co-located.
    partition_keys = [*HERO_KEYS, SLICE] if SLICE in snapshots.columns else HERO_KEYS
    dedup_keys = dict.fromkeys([*partition_keys, *keys, *ATTRIBUTE_COLUMNS])
    dedup_window = Window.partitionBy(*dedup_keys).orderBy(*order)
    candidates = (
        snapshots.withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") <= len(ATTRIBUTE_COLUMNS))
        .drop("repeat")
    )
    local_highs = _fold_attribute_highs(candidates, keys, order).select(
        *snapshots.columns
    )
    return _fold_attribute_highs(local_highs.repartition(*keys), keys, order)


def _fold_attribute_highs(
    snapshots: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Find the new highs within each partition, holding one Arrow batch in memory at a time."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, current_high = None, 0.0
        for batch in batches:
            is_new_key = np.zeros(len(batch), bool)
            for key_values in (batch[name].to_numpy(False) for name in keys):
                is_new_key[1:] |= key_values[1:] != key_values[:-1]
            (first_key,) = batch.select(list(keys))[:1].to_pylist()
            values = np.array([batch[name].to_numpy() for name in ATTRIBUTE_COLUMNS])
            row_indices, attr_indices, current_high = _find_new_highs(
                values,
                np.cumsum(is_new_key),
                current_high if first_key == last_key else 0.0,
            )
            (last_key,) = batch.select(list(keys))[-1:].to_pylist()
            yield (
                batch.take(row_indices)
                .append_column(
                    "attribute", pa.array(ATTRIBUTE_COLUMNS).take(attr_indices)
                )
                .append_column(
                    "record_value", pa.array(values[attr_indices, row_indices])
                )
            )

    schema = f"{snapshots.schema.toDDL()}, attribute string, record_value float"
    return snapshots.sortWithinPartitions(*keys, *order).mapInArrow(
        fold_partition, schema
    )


def _find_new_highs(
    values: np.ndarray, key_ids: np.ndarray, initial_high: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the row and attribute indices of each new high, and the last key's final high.

    ``values`` has one row per attribute. ``key_ids`` numbers the keys from 0, and key 0 starts at
    ``initial_high``. A high is never below an earlier strength value, which prunes most rows.
    """
    # Positive floats sort like their bit patterns, so packing the key ID into the upper bits lets
    # a single running maximum cover all keys.
    packed = key_ids << 32 | np.where(values > 0, values, 0).view(np.uint32)
    prior_max_strength = np.append(0, np.maximum.accumulate(packed[0])[:-1])
    candidates = np.flatnonzero(packed.max(axis=0) > prior_max_strength)
    high_by_key, new_highs = {0: initial_high}, []
    for row, key_id, attributes in zip(
        candidates, key_ids[candidates].tolist(), values.T[candidates].tolist()
    ):
        current_high = high_by_key.get(key_id, 0.0)
        if max(attributes) > current_high:
            attr_index = next(
                i for i, value in enumerate(attributes) if value > current_high
            )
            high_by_key[key_id] = attributes[attr_index]
            new_highs.append((row, attr_index))
    return *np.array(new_highs, np.int64).reshape(-1, 2).T, high_by_key.get(
        key_ids[-1], 0.0
    )
