"""Streaming end-of-match reports.

A game's records are pre-aggregated per hero and period. Each period is as long as the session gap,
so it cannot span two sessions. Only these partial aggregates stay in state until the session closes.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when, zeroifnull

from lanewatch.functions.names import hero_key, is_hero
from lanewatch.functions.times import MINUTE, floor_time, shift_time
from lanewatch.operators import decode
from lanewatch.plans.reuse import materialize
from lanewatch.sources.tables import COMBAT_FEED, HERO_FEED
from lanewatch.streaming.batches import Batch
from lanewatch.streaming.exchanges import Clock

SESSION_GAP = 10 * MINUTE

_LATEST_VALUE_COLUMNS = ("team_number", "level", "xp")
# SQL expressions for a combat event's contribution to the metrics of its attacker or target.
_METRIC_EXPRS = {
    "damage_dealt": "if(attacks AND combat_type = 'damage', amount, 0)",
    "healing_done": "if(attacks AND combat_type = 'heal', amount, 0)",
    "abilities": "bigint(attacks AND combat_type = 'ability')",
    "damage_taken": "if(NOT attacks AND combat_type = 'damage', amount, 0)",
    "gold": "if(NOT attacks AND combat_type = 'gold', amount, 0)",
}
_SESSION_KEYS = ("game", "session_start", "session_end")


def build_match_reports(batch: Batch, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return per-hero metrics for each session once both feeds are over ``gap`` past its end."""
    messages = _extract_message_partials(batch)
    events = _extract_combat_partials(batch)
    records = messages.unionByName(events, allowMissingColumns=True)
    with_period = records.withColumns(
        {"period": floor_time("last", gap), "first": col("last")}
    )
    new_partials = materialize(_merge_partials(with_period))
    previous_clock = Clock.before(batch, timedelta(), timedelta())
    current_clock = previous_clock.advanced(
        batch,
        new_partials.filter("name IS NOT NULL").withColumnRenamed("last", "event_time"),
        new_partials.filter("name IS NULL").withColumnRenamed("last", "combat_time"),
    )
    unsessionized = new_partials.withColumns(
        dict.fromkeys(_SESSION_KEYS[1:], lit(None).cast("timestamp"))
    )
    is_open = ~previous_clock.has_passed("session_end", gap)
    partials = batch.hold(
        "sessions", unsessionized, is_open, partial(_sessionize, gap=gap)
    )
    closed_sessions = partials.filter(current_clock.has_passed("session_end", gap))
    hero_groups = closed_sessions.filter("name IS NOT NULL").groupBy(
        *_SESSION_KEYS, "hero_key", "name"
    )
    metrics = closed_sessions.groupBy(*_SESSION_KEYS, "hero_key").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _METRIC_EXPRS)
    )
    return hero_groups.agg(
        *(F.max(name)["value"].alias(name) for name in _LATEST_VALUE_COLUMNS)
    ).join(metrics, [*_SESSION_KEYS, "hero_key"])


def _extract_message_partials(batch: Batch) -> DataFrame:
    timestamped_values = (
        F.expr(
            f"if({name} IS NULL, NULL, struct(event_time, seq, {name} AS value)) AS {name}"
        )
        for name in _LATEST_VALUE_COLUMNS
    )
    return decode.hero_messages(batch.feed(HERO_FEED)).select(
        "game",
        "name",
        hero_key("name").alias("hero_key"),
        F.expr("event_time AS last"),
        *timestamped_values,
    )


def _extract_combat_partials(batch: Batch) -> DataFrame:
    events = decode.combat_events(batch.feed(COMBAT_FEED))
    participants = events.selectExpr(
        "*", "stack(2, attacker, true, target, false) AS (unit, attacks)"
    )
    return participants.select(
        "game",
        when(is_hero("unit"), hero_key("unit")).alias("hero_key"),
        col("combat_time").alias("last"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _METRIC_EXPRS.items()),
    )


def _merge_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("game", "period", "hero_key", "name").agg(
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", *_LATEST_VALUE_COLUMNS)),
        *(F.sum(name).alias(name) for name in _METRIC_EXPRS),
    )


def _sessionize(parts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge ``parts`` and add session bounds. Window functions run on one row per game and period."""
    periods = parts.groupBy("game", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    game_window = Window.partitionBy("game").orderBy("period")
    continues_session = col("first") <= shift_time(lag("last").over(game_window), gap)
    sessions = (
        periods.withColumn(
            "opening", when(continues_session, None).otherwise(col("first"))
        )
        .withColumn("session_start", F.max("opening").over(game_window))
        .withColumn(
            "session_end",
            F.max("last").over(Window.partitionBy("game", "session_start")),
        )
    )
    return _merge_partials(parts).join(
        sessions.select(*_SESSION_KEYS, "period"), ["game", "period"]
    )
