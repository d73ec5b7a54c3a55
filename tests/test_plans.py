"""Check the shared query patterns against brute-force results, with and without hot keys."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lanewatch.plans import graphs, neighbours, ordered
from lanewatch.plans.neighbours import find_nearest_in_other_group
from lanewatch.plans.reuse import IterationMaterializer
from lanewatch.plans.slices import find_cuts
from tests.support import (
    assert_approx_nearest_neighbors,
    timestamp_at,
    to_sorted_rows,
    settings,
)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


def create_df(spark, rows, schema):
    return spark.createDataFrame(pd.DataFrame(rows, dtype=object), schema)


@pytest.mark.parametrize("backwards", [False, True])
def test_scan_matches_python_reference(spark, either_way, backwards):
    rng = Random(3)
    rows = [
        (rng.choice(("hot", "hot", "warm", None, f"k{i % 40}")), i // 200, i, value)
        for i in range(600)
        for value in [rng.choice((None, None, None, rng.randrange(-9, 99)))]
    ]
    # A long run of nulls produces slices with no value to carry into the next slice.
    rows = [(*row[:3], None if 100 < row[2] < 400 else row[3]) for row in rows]
    expected, values_by_key = [], defaultdict(list)
    for key, _, seq, value in reversed(rows) if backwards else rows:
        values = values_by_key[key]
        previous_value = values[-1] if values else None
        values += [] if value is None else [value]
        running_aggs = (values[-1], sum(values), max(values)) if values else (None,) * 3
        expected.append((seq, previous_value, *running_aggs))
    rng.shuffle(rows)
    result_df = ordered.scan(
        create_df(spark, rows, "key string, time int, seq int, value int"),
        ["key"],
        ["time", "seq"],
        backwards=backwards,
        before=ordered.previous("value"),
        value=ordered.latest("value"),
        total=ordered.total("value"),
        peak=ordered.maximum("value"),
    )
    assert result_df.columns == [
        "key",
        "time",
        "seq",
        "value",
        "before",
        "total",
        "peak",
    ]
    assert to_sorted_rows(
        result_df, "seq", "before", "value", "total", "peak"
    ) == sorted(expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_single_scan_returns_previous_and_next_non_null_values(
    spark, either_way, backwards
):
    # Non-null values are sparse enough that most slices contain only nulls.
    rows = [(seq % 2 or None, seq, seq if seq % 97 < 3 else None) for seq in range(600)]
    ordered_rows = rows[::-1] if backwards else rows
    expected = []
    for index, (key, seq, _) in enumerate(ordered_rows):
        frames = ordered_rows[:index][::-1], ordered_rows[index + 1 :]
        values = (
            [v for k, _, v in frame if k == key and v is not None] for frame in frames
        )
        expected.append(
            (seq, *(next(iter(frame_values), None) for frame_values in values))
        )
    result_df = ordered.scan(
        create_df(spark, rows, "key int, seq int, value int"),
        ["key"],
        ["seq"],
        backwards=backwards,
        before=ordered.previous("value"),
        after=ordered.following("value"),
    )
    assert to_sorted_rows(result_df, "seq", "before", "after") == sorted(expected)


def test_hot_key_with_single_timestamp_is_split_across_partitions(spark, sliced):
    df = spark.range(20_000).selectExpr("0 AS key", "0 AS time", "id AS seq")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = ordered.scan(
            df, ["key"], ["time", "seq"], place=ordered.total(lit(1))
        )
        actual = to_sorted_rows(
            result_df.select("seq", "place", spark_partition_id().alias("task"))
        )
    assert all(row_number == seq + 1 for seq, row_number, _ in actual)
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.4 * len(actual)


def test_detects_hot_keys_when_input_size_is_unknown(spark):
    rdd = spark.sparkContext.parallelize([(0, seq) for seq in range(3000)], 2)
    assert find_cuts(rdd.toDF("key int, seq int"), ["key"], ["seq"])


def test_materializer_keeps_only_latest_iteration(spark):
    materializer = IterationMaterializer()
    df = spark.range(3)
    files = []
    for _ in range(3):
        df = materializer.store(df.selectExpr("id + 1 AS id"))
        files.append(Path(df.inputFiles()[0].removeprefix("file:")))
    assert [file.exists() for file in files] == [False, False, True]
    assert to_sorted_rows(df) == [(3,), (4,), (5,)]


def test_neighbour_search_raises_when_accuracy_target_is_missed(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_SIZES", (1024,))
    points_df = spark.range(9).selectExpr(
        "id", "id AS group", "array(double(id)) AS vector"
    )
    with pytest.raises(RuntimeError, match="close to the best"):
        find_nearest_in_other_group(points_df, slack=0.5)


@pytest.fixture(params=["in tasks", "by joins"])
def either_size(request):
    if request.param == "by joins":
        request.getfixturevalue("tiny_tasks")


def test_connected_components_handles_long_chains(spark, either_size):
    rng = Random(5)
    nodes = rng.sample(range(-1000, 1000), 130)
    chain = nodes[:100]
    star = nodes[100:120]
    ring = nodes[120:129]
    self_loop = nodes[129:]
    node_pairs = [*zip(chain, chain[1:]), *((star[3], node) for node in star)]
    node_pairs += [*zip(ring, ring[1:] + ring[:1]), (self_loop[0], self_loop[0])] * 2
    edges = [(1, *pair) for pair in node_pairs] + [(2, chain[0], star[0])]
    expected = [
        (1, node, min(component))
        for component in (chain, star, ring, self_loop)
        for node in component
    ]
    expected += [(2, node, min(chain[0], star[0])) for node in (chain[0], star[0])]
    edges_df = create_df(spark, edges, "graph bigint, source bigint, target bigint")
    assert to_sorted_rows(graphs.connected_components(edges_df)) == sorted(expected)


def test_page_rank_matches_closed_form_solution(spark, either_size):
    edges = [
        (1, "a", "b", 1.0),
        (1, "a", "c", 3.0),
        (1, "b", "a", 2.0),
        (1, "b", "d", 2.0),
    ]
    edges += [(2, "a", "b", 5.0)]
    edges_df = create_df(
        spark, edges, "graph bigint, source string, target string, weight double"
    )
    ranks = [
        rank for *_, rank in to_sorted_rows(graphs.page_rank(edges_df, damping=0.3))
    ]
    transition_matrix = np.array(
        [[0, 0.25, 0.75, 0], [0.5, 0, 0, 0.5], [0.25] * 4, [0.25] * 4]
    )
    assert ranks[:4] == pytest.approx(
        np.linalg.solve(np.eye(4) - 0.3 * transition_matrix.T, [0.7 / 4] * 4)
    )
    assert ranks[4:] == pytest.approx([1 / 2.3, 1.3 / 2.3])


def test_neighbour_search_is_accurate_with_large_isolated_group(spark):
    rng = np.random.default_rng(6)
    vectors = rng.uniform(size=(15_000, 10))
    groups = rng.integers(1, 300, 15_000)
    groups[:5000] = 0
    vectors[:2500] = 1.2
    vectors[2500:5000] = rng.normal(-0.3, 0.01, (2500, 10))
    rows = [(i, int(groups[i]), vectors[i].tolist()) for i in range(len(groups))]
    points_df = create_df(spark, rows, "id bigint, group bigint, vector array<double>")
    assert_approx_nearest_neighbors(
        to_sorted_rows(find_nearest_in_other_group(points_df)),
        np.arange(15_000),
        groups,
        vectors,
    )


def test_neighbour_search_returns_no_rows_for_single_group(spark):
    points_df = spark.range(5).selectExpr(
        "id", "1L AS group", "array(double(id)) AS vector"
    )
    assert find_nearest_in_other_group(points_df).count() == 0
