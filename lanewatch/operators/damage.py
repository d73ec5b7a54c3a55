"""Hero damage metrics, derived from the combat log alone.

The filters and windowed aggregations also support streaming if the hits have a watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    try_divide,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from lanewatch.functions.names import hero_key, is_hero
from lanewatch.functions.times import HOUR, MINUTE, to_interval_string, to_micros
from lanewatch.plans.slices import Cuts, find_cuts

WINDOW_LENGTH = 5 * MINUTE
WINDOW_SLIDE = MINUTE
BURST_LENGTH = timedelta(seconds=10)
TOTAL_KEY = "ALL"

_BURSTS_PER_BLOCK = 6
# Expressions summed over each burst. Amounts are cast to decimal so that equal bursts tie
# regardless of the preceding running total; amounts too large for the cast remain doubles.
_BURST_SUM_EXPRS = {
    "hits": "1",
    "exact": "CAST(if(abs(amount) < 1e15, amount, 0) AS decimal(28, 12))",
    "huge_hits": "int(abs(amount) >= 1e15)",
    "huge": "if(abs(amount) < 1e15, 0, amount)",
}


def filter_damage_events(events: DataFrame) -> DataFrame:
    """Return the combat events of type ``damage``, regardless of attacker or target."""
    return events.filter(col("combat_type") == "damage")


def hero_hits(events: DataFrame) -> DataFrame:
    """Return the damage events dealt by heroes, with join keys that match the hero feed."""
    target_key = when(is_hero("target"), hero_key("target"))
    return (
        filter_damage_events(events)
        .filter(is_hero("attacker"))
        .withColumns({"attacker_key": hero_key("attacker"), "target_key": target_key})
        .withColumn(
            "on_other_hero", F.expr("coalesce(target_key != attacker_key, false)")
        )
    )


def filter_hero_vs_hero_hits(hits: DataFrame) -> DataFrame:
    """Return the hits whose target is another hero."""
    return hits.filter("on_other_hero")


def find_hit_cuts(hits: DataFrame) -> Cuts:
    """Find split points for the hits of each skewed game, for ordered scans by game or hero."""
    return find_cuts(hits, ["game"], ["combat_time", "seq"])


def aggregate_sliding_damage(
    hits: DataFrame,
    duration: timedelta = WINDOW_LENGTH,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """Aggregate hit count, damage and latest hit time per sliding window, game and attacker."""
    totals = hits.groupBy(
        _window("combat_time", duration, slide), "game", "attacker"
    ).agg(
        count("*").alias("hits"),
        F.sum("amount").alias("damage_total"),
        F.max("combat_time").alias("event_time"),
    )
    return _flatten_window(totals)


def aggregate_tumbling_damage(hits: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Sum damage per tumbling window and attacker, across games."""
    totals = hits.groupBy(_window("combat_time", duration, duration), "attacker").agg(
        F.sum("amount").alias("damage_total")
    )
    return _flatten_window(totals)


def rank_top_dealers(
    hits: DataFrame,
    top_n: int = 3,
    duration: timedelta = WINDOW_LENGTH,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """Return the ``top_n`` heroes by damage per game and sliding window, with their share of it."""
    totals = (
        hits.filter("amount IS NOT NULL")
        .groupBy(_window("combat_time", duration, slide), "game", "attacker_key")
        .agg(F.sum("amount").alias("damage_total"))
    )
    rank_window = Window.partitionBy("game", "window_start").orderBy(
        desc("damage_total"), "attacker_key"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _flatten_window(totals)
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "dealt": F.sum("damage_total").over(total_window),
            }
        )
        .filter(col("place") <= top_n)
        .selectExpr(
            "game",
            "window_start",
            "place",
            "attacker_key",
            "damage_total",
            "if(dealt > 0, damage_total / dealt, NULL) AS share",
        )
    )


def find_peak_bursts(hits: DataFrame, duration: timedelta = BURST_LENGTH) -> DataFrame:
    """Find the highest-damage window of ``duration`` per game and hero; ties go to the earliest.

    Hits are pre-aggregated per timestamp and partitioned into time blocks, each of which also gets
    a copy of the rows from the preceding ``duration``. A burst is the block's running total minus
    the running total ``duration`` earlier, so the cost is independent of hit density.
    """
    hero_keys = ["game", "attacker_key"]
    duration_micros = to_micros(duration)
    block_micros = _BURSTS_PER_BLOCK * duration_micros

    def block_start_sql(time_expr: str) -> str:
        return f"{time_expr} - pmod({time_expr}, {block_micros})"

    blocks_sql = f"array_distinct(array({block_start_sql('instant')}, {block_start_sql(f'(instant + {duration_micros})')}))"
    block_window = Window.partitionBy(*hero_keys, "block").orderBy("instant")

    def rolling_sum(column: str) -> Column:
        running_total = F.sum(column).over(
            block_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        lagged_total = F.sum(column).over(
            block_window.rangeBetween(Window.unboundedPreceding, -duration_micros)
        )
        return running_total - zeroifnull(lagged_total)

    totals = (
        hits.filter("amount IS NOT NULL")
        .groupBy(*hero_keys, unix_micros("combat_time").alias("instant"))
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _BURST_SUM_EXPRS.items()
            )
        )
    )
    return (
        totals.selectExpr("*", f"explode({blocks_sql}) AS block")
        .withColumns({name: rolling_sum(name) for name in _BURST_SUM_EXPRS})
        .filter(f"block = {block_start_sql('instant')}")
        .withColumn("amount", F.expr("double(exact) + if(huge_hits > 0, huge, 0)"))
        .groupBy(*hero_keys)
        .agg(F.expr("max(struct(amount, -instant AS earliness, hits)) AS best"))
        .selectExpr(
            *hero_keys,
            "timestamp_micros(-best.earliness) AS burst_end",
            "best.amount AS burst_total",
            "best.hits AS burst_hits",
        )
    )


def aggregate_matchups(hits: DataFrame) -> DataFrame:
    """Aggregate damage by attacker and target across games, with subtotals and a grand total."""
    matchup_keys = ["attacker_key", "target_key"]
    per_game = (
        filter_hero_vs_hero_hits(hits)
        .groupBy(*matchup_keys, "game")
        .agg(
            count("*").alias("hits"),
            count("amount").alias("amounts"),
            F.sum("amount").alias("damage"),
            F.max("amount").alias("damage_max"),
        )
    )
    return (
        per_game.cube(*matchup_keys)
        .agg(
            F.sum("hits").alias("hits"),
            count_distinct("game").alias("games"),
            F.sum("damage").alias("damage_total"),
            try_divide(F.sum("damage"), F.sum("amounts")).alias("damage_avg"),
            F.max("damage_max").alias("damage_max"),
        )
        .fillna(TOTAL_KEY, matchup_keys)
    )


def _window(time_col: str, duration: timedelta, slide: timedelta) -> Column:
    return window(time_col, to_interval_string(duration), to_interval_string(slide))


def _flatten_window(df: DataFrame) -> DataFrame:
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return df.selectExpr(*bounds, "*").drop("window")
