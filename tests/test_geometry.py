"""Check convex hulls and their intersections against exact arithmetic, including degenerate cases."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from lanewatch.functions import geometry
from lanewatch.jobs import teams
from tests.support import get_expected_result, to_sorted_rows

POINT_SCHEMA = "struct<x: double, y: double>"


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def outline(points):
    """Return the convex hull boundary in counter-clockwise order, including collinear points."""
    chains = []
    for sorted_points in (sorted(set(points)), sorted(set(points), reverse=True)):
        chain = []
        for point in sorted_points:
            while len(chain) > 1 and cross_product(chain[-2], chain[-1], point) < 0:
                chain.pop()
            chain.append(point)
        chains += chain
    return list(dict.fromkeys(chains))


def get_polygon_edges(points):
    vertices = outline(points)
    return list(zip(vertices, vertices[1:] + vertices[:1]))


def area(points):
    return sum(cross_product((0, 0), a, b) for a, b in get_polygon_edges(points)) / 2


def overlap(first, second):
    """Return the intersection area of two hulls, using the vertices and edge crossings in both."""
    if not area(first) or not area(second):
        return 0
    edges = get_polygon_edges(first) + get_polygon_edges(second)
    vertices = [*first, *second]
    for (a, b), (c, d) in combinations(edges, 2):
        if cross_product(c, d, a) != cross_product(c, d, b):
            t = Fraction(cross_product(c, d, a)) / (
                cross_product(c, d, a) - cross_product(c, d, b)
            )
            vertices.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
    return area(
        [
            point
            for point in vertices
            if all(cross_product(a, b, point) >= 0 for a, b in edges)
        ]
    )


@pytest.mark.parametrize("size", [3, 5, 6])
def test_hull_functions_match_exact_arithmetic(spark, size):
    rng = Random(size)

    def generate_points(count, grid_size):
        return [
            (rng.randrange(grid_size), rng.randrange(grid_size)) for _ in range(count)
        ]

    grid_sizes = [rng.choice((1, 2, 3, 4, 4, 5, 50)) for _ in range(600)]
    cases = [
        (generate_points(size, n), generate_points(size, n), generate_points(1, n))
        for n in grid_sizes
    ]
    cases_df = spark.createDataFrame(
        [
            (i, *([tuple(map(float, p)) for p in points] for points in c))
            for i, c in enumerate(cases)
        ],
        f"id int, first array<{POINT_SCHEMA}>, second array<{POINT_SCHEMA}>, probes array<{POINT_SCHEMA}>",
    ).withColumn("probe", col("probes")[0])
    hulls_df = geometry.with_hull(
        geometry.with_hull(cases_df, "first", "a", size), "second", "b", size
    )
    result_df = hulls_df.select(
        "id",
        geometry.hull_outline("a").alias("outline"),
        geometry.hull_outline("b").alias("other"),
        geometry.hull_area("a", size).alias("area"),
        geometry.is_inside_hull("first", "probe", size).alias("inside"),
    ).withColumn("overlap", geometry.overlap_area("outline", "other"))
    for row in result_df.collect():
        first, second, (probe,) = cases[row.id]
        assert [tuple(point) for point in row.outline] == outline(first)
        assert row.area == area(first)
        assert row.inside == all(
            cross_product(a, b, probe) > 0 for a, b in get_polygon_edges(first)
        )
        if area(first) and area(second):
            assert row.overlap == pytest.approx(float(overlap(first, second)), abs=1e-9)


def test_bearing_range_starts_at_negative_y_axis(spark):
    points = [(0, -1), (1, -1), (1, 0), (0, 2), (-1, 0), (-1, -1), (-1e-30, -1), (0, 0)]
    points_df = spark.createDataFrame(
        [(tuple(map(float, point)),) for point in points], f"p {POINT_SCHEMA}"
    )
    *angles, near_max_angle, origin_angle = [
        row[0] for row in points_df.select(geometry.bearing("p")).collect()
    ]
    assert angles == [-90, -45, 0, 90, 180, 225]
    assert 269.999 < near_max_angle < 270
    assert origin_angle != origin_angle


@pytest.mark.parametrize("folder", ["odd", "recorded"])
def test_territory_overlap_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    latest_positions, positions_by_minute = {}, {}
    positions = get_expected_result(data_dir, "team_positions_by_game").to_pylist()
    for row in sorted(positions, key=lambda row: (row["event_time"], row["seq"])):
        game = row["game"]
        latest_positions[game, row["team_number"]] = [
            (row[f"x{i}"], row[f"y{i}"]) for i in range(1, 6)
        ]
        if (
            row["team_number"] in (2, 3)
            and (game, 2) in latest_positions
            and (game, 3) in latest_positions
        ):
            minute = row["event_time"].replace(second=0, microsecond=0)
            positions_by_minute[game, minute] = (
                latest_positions[game, 2],
                latest_positions[game, 3],
            )
    actual = to_sorted_rows(teams.territory_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(positions_by_minute)
    for game, minute, *areas in actual:
        first, second = (
            [tuple(map(Fraction, p)) for p in team]
            for team in positions_by_minute[game, minute]
        )
        expected_areas = [area(first), area(second), overlap(first, second)]
        assert areas == pytest.approx(list(map(float, expected_areas)), abs=1e-4, rel=0)
