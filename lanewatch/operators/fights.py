"""Combat analytics: team fights, skirmishes, death hotspots and impact scores."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    session_window,
    size,
    when,
)

from lanewatch.functions.times import to_interval_string, shift_time
from lanewatch.operators.damage import find_hit_cuts, filter_hero_vs_hero_hits
from lanewatch.plans import ordered
from lanewatch.plans.graphs import connected_components, page_rank
from lanewatch.plans.reuse import materialize

FIGHT_GAP = timedelta(seconds=15)
SKIRMISH_GAP = timedelta(seconds=10)

# The cell itself and four of its eight neighbours; the other four are covered by symmetry.
_ADJACENT_CELL_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def detect_team_fights(hits: DataFrame, max_gap: timedelta = FIGHT_GAP) -> DataFrame:
    """Sessionize each game's hero-vs-hero ``hits`` into fights, split at gaps over ``max_gap``.

    On a watermarked stream, each fight is emitted once, after its session window closes.
    """
    participants = array_union(collect_set("attacker_key"), collect_set("target_key"))
    return (
        hits.groupBy("game", session_window("combat_time", to_interval_string(max_gap)))
        .agg(
            F.min("combat_time").alias("fight_start"),
            F.max("combat_time").alias("fight_end"),
            count("*").alias("hits"),
            size(participants).cast("bigint").alias("heroes"),
            F.sum("amount").alias("damage_total"),
        )
        .drop("session_window")
    )


def detect_skirmishes(hits: DataFrame, max_gap: timedelta = SKIRMISH_GAP) -> DataFrame:
    """Group hero-vs-hero hits, linking those that share a hero and are at most ``max_gap`` apart.

    To avoid linking hits pairwise, each hero's hits, dealt or taken, are sessionized first. Each
    hit is then an edge between its attacker's session and its target's, and skirmishes are the
    connected components of that much smaller graph.
    """
    hero_keys = ["game", "hero_key"]
    order_cols = ["combat_time", "seq"]
    cuts = find_hit_cuts(hits)
    hero_hits = filter_hero_vs_hero_hits(hits).selectExpr(
        "game",
        *order_cols,
        "amount",
        "explode(array(attacker_key, target_key)) AS hero_key",
    )
    hero_hits = ordered.scan(
        hero_hits,
        hero_keys,
        order_cols,
        cuts,
        previous_time=ordered.previous("combat_time"),
    )
    is_same_session = col("combat_time") <= shift_time("previous_time", max_gap)
    # The session ID (``bout``) is the seq of the session's first hit. Two sessions started by the
    # same hit share an ID, which is safe because they belong to the same skirmish.
    session_start_seq = when(is_same_session, None).otherwise(col("seq"))
    hero_hits = ordered.scan(
        hero_hits, hero_keys, order_cols, cuts, bout=ordered.latest(session_start_seq)
    )
    hero_hits = materialize(hero_hits.drop("previous_time"))
    edges = hero_hits.groupBy(col("game").alias("graph"), "seq").agg(
        F.min("bout").alias("source"), F.max("bout").alias("target")
    )
    components = connected_components(edges).selectExpr("node AS bout", "component")
    # Each hit appears twice (once for the attacker, once for the target), so halve the totals.
    return (
        hero_hits.join(components, "bout")
        .groupBy("component")
        .agg(
            F.min("seq").alias("skirmish_id"),
            any_value("game").alias("game"),
            F.min("combat_time").alias("first_time"),
            F.max("combat_time").alias("last_time"),
            expr("count(*) div 2").alias("hits"),
            count_distinct("hero_key").alias("heroes"),
            F.sum(col("amount") / 2).alias("damage_total"),
        )
        .drop("component")
    )


def find_death_hotspots(deaths: DataFrame) -> DataFrame:
    """Find map cells with at least the mean death count and group adjacent ones into zones."""
    cells = materialize(
        deaths.groupBy("cell_x", "cell_y").agg(count("*").alias("deaths"))
    )
    hotspots = cells.filter(
        col("deaths") >= cells.select(avg("deaths")).scalar()
    ).selectExpr("*", f"shiftleft(bigint(cell_x), 32) + (cell_y + {2**31}L) AS node")
    neighbours_sql = ", ".join(
        f"cell_x + {dx}L, cell_y + {dy}L" for dx, dy in _ADJACENT_CELL_OFFSETS
    )
    edges = (
        hotspots.selectExpr(
            "node AS source",
            f"stack({len(_ADJACENT_CELL_OFFSETS)}, {neighbours_sql}) AS (x, y)",
        )
        .join(
            hotspots.selectExpr("node AS target", "cell_x AS x", "cell_y AS y"),
            ["x", "y"],
        )
        .withColumn("graph", lit(0))
    )
    zone_cells = hotspots.join(connected_components(edges), "node")
    zones = zone_cells.groupBy("component").agg(
        min_by("cell_x", "node").alias("zone_x"),
        min_by("cell_y", "node").alias("zone_y"),
        count("*").alias("zone_cells"),
        F.sum("deaths").alias("zone_deaths"),
    )
    return zone_cells.join(zones, "component").drop("component", "node", "graph")


def compute_impact_scores(hits: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank within each game, over damage-weighted edges from target to attacker."""
    edges = (
        filter_hero_vs_hero_hits(hits)
        .filter("amount > 0")
        .selectExpr(
            "game AS graph", "target_key AS source", "attacker_key AS target", "amount"
        )
        .groupBy("graph", "source", "target")
        .agg(F.sum("amount").alias("weight"))
    )
    return page_rank(edges, damping).toDF("game", "hero_key", "impact")
