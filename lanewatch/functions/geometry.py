"""Column expressions for map geometry.

A point is a ``struct<x: double, y: double>``. A hull is a ``struct<xs, ys>`` of two arrays that
list its boundary counter-clockwise. Hulls of ``size`` points always have ``2 * size - 2`` entries,
padded with repeated points. The fixed length allows formulas to be unrolled into plain arithmetic
that supports Spark codegen, whereas higher-order array functions would be interpreted.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from lanewatch.properties import TEAM_SIZE

# Side length of a map cell, and the world y coordinate of cell row 0. Rows increase downwards.
CELL_SIZE = 128
MAP_TOP = 32768

_SqlPoint = tuple[str, str]


def world_x(prefix: str = "") -> Column:
    """Compute a snapshot's world x coordinate, using 32-bit floats to match the game."""
    return expr(f"float({prefix}cell_x) * {CELL_SIZE}F + {prefix}vec_x")


def world_y(prefix: str = "") -> Column:
    """Compute a snapshot's world y coordinate, using 32-bit floats to match the game."""
    return expr(f"float({prefix}cell_y) * -{CELL_SIZE}F - {prefix}vec_y + {MAP_TOP}F")


def world_point(prefix: str = "") -> Column:
    """Return a snapshot's world position as a point struct."""
    x = world_x(prefix).cast("double")
    y = world_y(prefix).cast("double")
    return struct(x.alias("x"), y.alias("y"))


def distance(start: Column, end: Column) -> Column:
    """Return the Euclidean distance between two points, or null if either is null."""
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    return sqrt(dx * dx + dy * dy)


def bearing(point: str) -> Column:
    """Return the polar angle of ``point`` in degrees within [-90, 270), or NaN at the origin."""
    angle = f"degrees(atan2({point}.y, {point}.x))"
    return expr(f"""CASE
            WHEN {point}.x = 0 AND {point}.y = 0 THEN double('NaN')
            WHEN {point}.x < 0 AND {point}.y < 0
                THEN least({angle} + 360, {math.nextafter(270, 0)}D)
            ELSE {angle}
        END""")


def with_hull(
    df: DataFrame, points: str, hull: str = "hull", size: int = TEAM_SIZE
) -> DataFrame:
    """Add a convex ``hull`` column for an array of ``size`` points; null if the array is null.

    With the points sorted by x and y, the first and last are hull vertices. Any other point is on
    the lower hull if it is not above any line between points on either side of it, and on the upper
    hull if it is not below any. The hull starts at the first point and includes collinear points.
    """
    last = size - 1
    coords = [(f"_x{i}", f"_y{i}") for i in range(size)]

    def build_boundary_predicate(index: int, comparison: str) -> str:
        endpoint_pairs = ((i, j) for i in range(index) for j in range(index + 1, size))
        return " AND ".join(
            f"_turn_{i}_{index}_{j} {comparison} 0" for i, j in endpoint_pairs
        )

    def build_vertex_sql(
        candidates: range, chain: str, fallback_index: int, axis: str
    ) -> str:
        cases = " ".join(f"WHEN _{chain}{i} THEN _{axis}{i}" for i in candidates)
        return (
            f"CASE {cases} ELSE _{axis}{fallback_index} END"
            if cases
            else f"_{axis}{fallback_index}"
        )

    def build_boundary_sql(axis: str) -> str:
        lower = [
            build_vertex_sql(range(i, 0, -1), "lower", 0, axis) for i in range(last)
        ]
        upper = [
            build_vertex_sql(range(i, last), "upper", last, axis)
            for i in range(last, 0, -1)
        ]
        return f"array({', '.join(lower + upper)}) AS {axis}s"

    return (
        df.selectExpr("*", f"sort_array({points}) AS _sorted")
        .selectExpr(
            "*", *(f"_sorted[{i}].{a} AS _{a}{i}" for i in range(size) for a in "xy")
        )
        .selectExpr(
            "*",
            *(
                f"{_cross_product_sql(coords[i], coords[k], coords[j])} AS _turn_{i}_{k}_{j}"
                for i, k, j in combinations(range(size), 3)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{build_boundary_predicate(i, '>=')} AS _lower{i}"
                for i in range(1, last)
            ),
            *(
                f"{build_boundary_predicate(i, '<=')} AS _upper{i}"
                for i in range(1, last)
            ),
        )
        .selectExpr(
            *df.columns,
            f"if(_x0 IS NULL, NULL, struct({build_boundary_sql('x')}, {build_boundary_sql('y')})) AS {hull}",
        )
    )


def hull_outline(hull: str) -> Column:
    """Return the distinct boundary points of ``hull``, preserving their order."""
    points = arrays_zip(col(f"{hull}.xs").alias("x"), col(f"{hull}.ys").alias("y"))
    return array_distinct(points)


def hull_area(hull: str, size: int = TEAM_SIZE) -> Column:
    """Compute the area of ``hull`` by fan triangulation; exactly 0 if its points are collinear."""
    first, *rest = (
        (f"get({hull}.xs, {i})", f"get({hull}.ys, {i})") for i in range(2 * size - 2)
    )
    cross_products = (
        _cross_product_sql(first, start, end) for start, end in zip(rest, rest[1:])
    )
    return expr(f"abs({' + '.join(['0D', *cross_products])}) / 2")


def is_inside_hull(points: str, query_point: str, size: int = TEAM_SIZE) -> Column:
    """Check whether ``query_point`` is strictly inside the hull of ``size`` points; false if null.

    It is inside if every ray from it through another point has at least one point to its right.
    """
    origin = f"{query_point}.x", f"{query_point}.y"
    coords = [(f"get({points}, {i}).x", f"get({points}, {i}).y") for i in range(size)]
    right_side_checks: list[list[str]] = [[] for _ in coords]
    for i, j in combinations(range(size), 2):
        cross_product = _cross_product_sql(origin, coords[i], coords[j])
        right_side_checks[i].append(f"{cross_product} < 0")
        right_side_checks[j].append(f"{cross_product} > 0")
    equality_checks = [f"{x} = {origin[0]} AND {y} = {origin[1]}" for x, y in coords]
    predicates = [
        f"({' OR '.join([is_equal, *checks])})"
        for is_equal, checks in zip(equality_checks, right_side_checks)
    ]
    return expr(
        f"coalesce({' AND '.join(predicates)} AND NOT ({' AND '.join(equality_checks)}), false)"
    )


def overlap_area(outline: Column | str, other_outline: str) -> Column:
    """Compute the intersection area of two convex outlines using Sutherland-Hodgman clipping.

    Both outlines must have nonzero area.
    """
    intersection = aggregate(
        _edges(col(other_outline)),
        _concat_nullable_points(outline),
        _clip_to_half_plane,
    )
    return aggregate(
        array(intersection), lit(0.0), lambda _, polygon: _polygon_area(polygon)
    )


def _cross_product_sql(start: _SqlPoint, end: _SqlPoint, point: _SqlPoint) -> str:
    """Build SQL for twice a triangle's signed area, positive if ``point`` is left of the line."""
    (x0, y0), (x1, y1), (x, y) = start, end, point
    return f"(({x1} - {x0}) * ({y} - {y0}) - ({y1} - {y0}) * ({x} - {x0}))"


def _cross_product(edge: Column, point: Column) -> Column:
    """Column equivalent of :func:`_cross_product_sql`, for use in higher-order functions."""
    start, end = edge["start"], edge["end"]
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    return dx * (point["y"] - start["y"]) - dy * (point["x"] - start["x"])


def _edges(polygon: Column) -> Column:
    def build_edge(start: Column, index: Column) -> Column:
        end = coalesce(get(polygon, index + 1), get(polygon, 0))
        return struct(start.alias("start"), end.alias("end"))

    return transform(polygon, build_edge)


def _concat_nullable_points(points: Column | str) -> Column:
    return concat(points).cast("array<struct<x: double, y: double>>")


def _clip_to_half_plane(polygon: Column, line: Column) -> Column:
    """Clip ``polygon``, keeping vertices on or left of ``line`` and adding edge intersections."""

    def clip_edge(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        start_side = _cross_product(line, start)
        end_side = _cross_product(line, end)
        fraction = start_side / (start_side - end_side)
        intersection = struct(
            *((start[a] + fraction * (end[a] - start[a])).alias(a) for a in "xy")
        )
        return array(
            when(start_side >= 0, start), when(start_side * end_side < 0, intersection)
        )

    return F.filter(flatten(transform(_edges(polygon), clip_edge)), isnotnull)


def _polygon_area(polygon: Column) -> Column:
    cross_products = transform(
        _edges(polygon), lambda edge: _cross_product(edge, get(polygon, 0))
    )
    return F.abs(aggregate(cross_products, lit(0.0), lambda acc, x: acc + x)) / 2
