"""Team territory, defined as the convex hull of the members' positions.

``positions`` is the output of ``teams.compute_team_positions``. The first three functions work row
by row, so they support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from lanewatch.functions import geometry
from lanewatch.functions.times import MINUTE, floor_time, millis_between
from lanewatch.operators.snapshots import find_hero_cuts, hero_snapshots
from lanewatch.plans import ordered
from lanewatch.plans.neighbours import find_nearest_in_other_group
from lanewatch.plans.reuse import evaluate_once
from lanewatch.plans.sizes import repartition_for_tasks
from lanewatch.plans.slices import SLICE, NO_CUTS, Cuts
from lanewatch.plans.temporal import join_latest
from lanewatch.properties import (
    ALIVE,
    EVENT_ORDER,
    HERO_KEYS,
    POSITION_COLUMNS,
    TEAM_KEYS,
    TEAM_SIZE,
    TEAMS,
)


def sort_by_bearing(positions: DataFrame) -> DataFrame:
    """Add a ``bearing`` to each point and sort each row's ``positions`` by bearing, x and y."""
    points = [
        struct(
            geometry.bearing(f"positions[{i}]").alias("bearing"),
            expr(f"positions[{i}].x AS x"),
            expr(f"positions[{i}].y AS y"),
        )
        for i in range(TEAM_SIZE)
    ]
    return positions.withColumn("positions", sort_array(array(*points)))


def rank_positions_by_bearing(positions: DataFrame) -> DataFrame:
    """Return one row per position, with its rank (``place``) by bearing from the map origin."""
    return (
        sort_by_bearing(positions)
        .select(
            "seq", *TEAM_KEYS, posexplode_outer("positions").alias("index", "point")
        )
        .selectExpr(
            "seq",
            "index + 1 AS place",
            *TEAM_KEYS,
            "point.x",
            "point.y",
            "point.bearing",
        )
    )


def compute_boundaries(positions: DataFrame) -> DataFrame:
    """Return one row per territory boundary point, counter-clockwise from the leftmost."""
    vertices = posexplode(geometry.hull_outline("hull")).alias("index", "point")
    return (
        geometry.with_hull(positions, "positions")
        .select("seq", *TEAM_KEYS, vertices)
        .selectExpr("seq", "index + 1 AS vertex_no", *TEAM_KEYS, "point.x", "point.y")
    )


def compute_areas(positions: DataFrame) -> DataFrame:
    """Compute the ``area`` of each territory, in square map units."""
    return geometry.with_hull(positions, "positions").select(
        "seq", *TEAM_KEYS, "event_time", geometry.hull_area("hull").alias("area")
    )


def get_latest_per_timestamp(
    positions: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return each team's positions after all messages with the same timestamp are applied.

    A timestamp may span slices, so each slice is pre-aggregated before the shuffle into ``tasks``
    partitions.
    """
    group_keys = (*TEAM_KEYS, "event_time")
    latest_aggs = F.max("seq").alias("seq"), max_by("positions", "seq").alias(
        "positions"
    )
    if tasks and SLICE in positions.columns:
        positions = repartition_for_tasks(
            positions.groupBy(*group_keys, SLICE).agg(*latest_aggs), tasks, *group_keys
        )
    return positions.groupBy(*group_keys).agg(*latest_aggs)


def get_latest_per_minute(positions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return each team's latest ``seq`` and ``positions`` for every minute in which it has rows.

    A minute may span slices, so each slice is pre-aggregated before the shuffle into ``tasks``
    partitions.
    """
    group_keys = (*TEAM_KEYS, "minute_start")
    latest_agg = max_by(struct(*EVENT_ORDER, "positions"), struct(*EVENT_ORDER)).alias(
        "last"
    )
    positions = positions.withColumn("minute_start", floor_time("event_time", MINUTE))
    if tasks and SLICE in positions.columns:
        latest_per_slice = (
            positions.groupBy(*group_keys, SLICE)
            .agg(latest_agg)
            .select(*group_keys, "last.*")
        )
        positions = repartition_for_tasks(latest_per_slice, tasks, *group_keys)
    return (
        positions.groupBy(*group_keys)
        .agg(latest_agg)
        .select(*group_keys, "last.seq", "last.positions")
    )


def summarize_control(positions: DataFrame, cuts: Cuts) -> DataFrame:
    """Compute how long each team held territory, and its time-weighted mean, peak and final area.

    ``cuts`` is the result of ``find_game_cuts`` on the source messages.
    """
    intervals = ordered.scan(
        compute_areas(get_latest_per_timestamp(positions, cuts.tasks)).drop("seq"),
        TEAM_KEYS,
        ["event_time"],
        cuts.by("event_time"),
        held_since=ordered.previous("event_time"),
        held_area=ordered.previous("area"),
    ).withColumn(
        "held_ms", coalesce(millis_between("held_since", "event_time"), lit(0))
    )
    return intervals.groupBy(*TEAM_KEYS).agg(
        F.sum("held_ms").alias("held_ms"),
        expr("try_divide(sum(held_area * held_ms), sum(held_ms))").alias("mean_area"),
        F.max("area").alias("peak_area"),
        max_by("area", "event_time").alias("final_area"),
    )


def compute_overlaps(positions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Compute both teams' areas and their overlap at the end of each minute of a game.

    ``tasks`` is the result of ``estimate_task_count`` on the source messages.
    """
    team_columns = [f"team{team}" for team in TEAMS]
    latest_positions = get_latest_per_minute(
        positions.filter(col("team_number").isin(*TEAMS)), tasks
    )
    pivoted = (
        repartition_for_tasks(latest_positions, tasks, "game")
        .groupBy("game", "minute_start")
        .agg(
            *(
                expr(
                    f"any_value(positions) FILTER (WHERE team_number = {team}) AS {column}"
                )
                for team, column in zip(TEAMS, team_columns)
            )
        )
    )
    territories = ordered.scan(
        pivoted,
        ["game"],
        ["minute_start"],
        NO_CUTS,
        **{column: ordered.latest(column) for column in team_columns},
    ).dropna(subset=team_columns)
    for column in team_columns:
        hull_columns = {
            f"{column}_area": geometry.hull_area("hull"),
            f"{column}_outline": geometry.hull_outline("hull"),
        }
        territories = evaluate_once(
            geometry.with_hull(territories, column), **hull_columns
        ).drop("hull")
    area_columns = [f"{column}_area" for column in team_columns]
    overlap_area = geometry.overlap_area(
        *(f"{column}_outline" for column in team_columns)
    )
    return territories.select(
        "game",
        "minute_start",
        *area_columns,
        least(overlap_area, *area_columns).alias("overlap_area"),
    )


def count_intrusions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Count how often each hero is observed alive in enemy territory, and how often it enters."""
    columns = ["team_number", "life_state", *POSITION_COLUMNS]
    team_a, team_b = TEAMS
    enemy_team = (
        f"CASE team_number WHEN {team_a} THEN {team_b} WHEN {team_b} THEN {team_a} END"
    )
    observations = hero_snapshots(messages, columns, per_instant=True).select(
        *HERO_KEYS,
        *EVENT_ORDER,
        expr(f"coalesce({enemy_team}, team_number) AS team_number"),
        expr(f"life_state = {ALIVE} AND {enemy_team} IS NOT NULL AS can_intrude"),
        geometry.world_point().alias("point"),
    )
    cuts = find_hero_cuts(messages).by("event_time")
    with_enemy_positions = join_latest(
        observations,
        "event_time",
        get_latest_per_timestamp(positions, cuts.tasks),
        "event_time",
        TEAM_KEYS,
        ["positions"],
        same_instant=True,
        sources=(messages, messages),
    )
    is_intruding = col("can_intrude") & geometry.is_inside_hull("positions", "point")
    flagged = with_enemy_positions.select(
        *HERO_KEYS, "event_time", is_intruding.alias("intrudes")
    )
    return (
        ordered.scan(
            flagged,
            HERO_KEYS,
            ["event_time"],
            cuts,
            intruded=ordered.previous("intrudes"),
        )
        .groupBy(*HERO_KEYS)
        .agg(
            count("*").alias("sightings"),
            count_if("intrudes").alias("intrusions"),
            expr("count_if(intrudes AND intruded IS NOT TRUE)").alias("entries"),
            expr("min(event_time) FILTER (WHERE intrudes)").alias("first_entry"),
        )
    )


def find_similar_formations(
    positions: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Match each team's last formation per minute to a similar formation from another game.

    Uses approximate nearest neighbours by Euclidean distance, with coordinates ordered by bearing.
    ``tasks`` is the result of ``estimate_task_count`` on the source messages.
    """
    coordinates = (f"positions[{i}].{axis}" for i in range(TEAM_SIZE) for axis in "xy")
    points = sort_by_bearing(get_latest_per_minute(positions, tasks)).selectExpr(
        "seq AS id", "game AS group", f"array({', '.join(coordinates)}) AS vector"
    )
    return find_nearest_in_other_group(points).toDF(
        "seq", "game", "neighbour_seq", "neighbour_game", "distance"
    )
