"""Frequent route mining over the map regions that heroes visit in each life."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    max_by,
    sequence,
    size,
)

from lanewatch.functions.geometry import world_point
from lanewatch.operators.snapshots import find_hero_cuts, hero_snapshots
from lanewatch.plans import ordered
from lanewatch.plans.reuse import IterationMaterializer, materialize
from lanewatch.plans.sizes import repartition_for_tasks
from lanewatch.plans.slices import estimate_task_count
from lanewatch.properties import ALIVE, EVENT_ORDER, HERO_KEYS, POSITION_COLUMNS

REGION_SIZE = 4096

_LIFE_KEYS = (*HERO_KEYS, "life")
_STEP_KEYS = (*_LIFE_KEYS, "step")


def build_region_paths(
    messages: DataFrame, region_size: int = REGION_SIZE
) -> DataFrame:
    """Return ``game, name, life, step, region`` per region entered; each life starts at step 1."""
    snapshots = hero_snapshots(
        messages, ["life_state", *POSITION_COLUMNS], previous=["life_state"]
    )
    cuts = find_hero_cuts(messages)
    point = world_point()
    region = concat_ws(",", *(floor(point[axis] / region_size) for axis in "xy"))
    life_number = ordered.total(
        expr(f"int(previous_life_state IS DISTINCT FROM {ALIVE})")
    )
    alive = snapshots.filter(col("life_state") == ALIVE).withColumn("region", region)
    positions = (
        ordered.scan(alive, HERO_KEYS, EVENT_ORDER, cuts, life=life_number)
        .groupBy(*_LIFE_KEYS, "event_time")
        .agg(F.max("seq").alias("seq"), max_by("region", "seq").alias("region"))
    )
    cuts = cuts.in_place()
    lagged = ordered.scan(
        positions, _LIFE_KEYS, EVENT_ORDER, cuts, left=ordered.previous("region")
    )
    entries = lagged.filter("region IS DISTINCT FROM left")
    numbered = ordered.scan(
        entries, _LIFE_KEYS, EVENT_ORDER, cuts, step=ordered.total(lit(1))
    )
    return numbered.select(*_STEP_KEYS, "region")


def common_routes(
    steps: DataFrame, min_lives: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find frequent contiguous region sequences in the output of :func:`build_region_paths`.

    A route is frequent if it occurs in at least ``min_lives`` lives and in at least
    ``1 / support_divisor`` of all lives.

    Every subroute of a frequent route is also frequent (the Apriori property). Each step therefore
    keeps only the longest frequent route starting there, and routes of the current maximum length
    are extended with the route that follows them. That length doubles on every iteration.
    """
    materializer = IterationMaterializer()
    length = 1
    frequent_routes = []
    num_tasks = estimate_task_count(steps)
    longest_paths = materializer.store(
        steps.select(*_STEP_KEYS, array("region").alias("path"))
    )
    total_lives = longest_paths.filter("step = 1").count()
    while True:
        candidates = _generate_candidate_routes(longest_paths, length, num_tasks)
        support_counts = (
            candidates.groupBy("route", "regions", "game")
            .agg(count_distinct("name", "life").alias("lives"))
            .groupBy("route", "regions")
            .agg(F.sum("lives").alias("lives"), count("*").alias("games"))
        )
        is_frequent = (
            f"lives >= {min_lives} AND lives * {support_divisor} >= {total_lives}"
        )
        frequent_routes.append(materialize(support_counts.filter(is_frequent)))
        length *= 2
        if frequent_routes[-1].filter(col("regions") == length).isEmpty():
            return reduce(DataFrame.union, frequent_routes).withColumn(
                "share", col("lives") / total_lives
            )
        frequent_paths = candidates.join(
            frequent_routes[-1], "route", "left_semi"
        ).select(*longest_paths.columns)
        longest_paths = materializer.store(
            longest_paths.union(frequent_paths)
            .groupBy(*_STEP_KEYS)
            .agg(expr("max(path) path"))
        )


def _generate_candidate_routes(
    longest_paths: DataFrame, length: int, num_tasks: int | None
) -> DataFrame:
    """Generate candidate routes of ``length + 1`` to ``2 * length`` regions."""
    suffixes = longest_paths.selectExpr(
        *_LIFE_KEYS, f"step - {length} AS step", "path AS onward"
    )
    # Force a sort-merge join. Materialized steps take only a few bytes each, so Spark would
    # otherwise broadcast millions of rows.
    return (
        repartition_for_tasks(
            longest_paths.filter(size("path") == length), num_tasks, *_STEP_KEYS
        )
        .join(
            repartition_for_tasks(suffixes, num_tasks, *_STEP_KEYS).hint("merge"),
            list(_STEP_KEYS),
        )
        .withColumn("more", explode(sequence(lit(1), size("onward"))))
        .selectExpr(*_STEP_KEYS, "path || slice(onward, 1, more) AS path")
        .selectExpr("*", "array_join(path, '>') AS route", "size(path) AS regions")
    )
