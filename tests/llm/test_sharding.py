"""Tests for shard balance, row positions and virtual slot rebalancing."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lanewatch.llm import queries
from lanewatch.llm.sharding import SlotMap
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table, sort_rows


def assert_contiguous_positions(assignments):
    by_shard = defaultdict(list)
    for shard, position in assignments:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def assert_balanced_shards(sizes, num_shards, within):
    totals = Counter()
    for shard, size in sizes:
        totals[shard] += size
    assert sorted(totals) == list(range(num_shards))
    assert max(totals.values()) <= (1 + within) * min(totals.values())


def test_recorded_documents_are_balanced_across_shards(spark, many_games):
    actual = queries.balanced_shards(spark, many_games).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in corpus.read_recorded_rows(many_games)
    )
    assert_contiguous_positions((row.shard, row.slot) for row in actual)
    assert_balanced_shards(((row.shard, row.size) for row in actual), 40, within=0.001)


def test_rebalance_minimizes_slot_moves_and_retains_old_versions(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "id % 97 AS bytes", "'old' AS shard"
    )
    size_col = col("bytes")
    assert (
        SlotMap(spark, str(tmp_path), slots=2000).rebalance(docs_df, 10, size_col) == 1
    )
    slot_map = SlotMap(spark, str(tmp_path))
    assert slot_map.slots == 2000
    assert [
        slot_map.rebalance(docs_df, num_shards, size_col) for num_shards in (10, 11, 9)
    ] == [2, 3, 4]
    assert slot_map.moves(1, 2).isEmpty()
    assert {row.target for row in slot_map.moves(2, 3).collect()} == {10}
    assert {row.source for row in slot_map.moves(3, 4).collect()} == {9, 10}
    for version, num_shards in ((1, 10), (3, 11), (4, 9)):
        shard_sizes_df = (
            slot_map.assign(docs_df, size_col, version).groupBy("shard").sum("bytes")
        )
        assert_balanced_shards(shard_sizes_df.collect(), num_shards, within=0.02)


def test_assigns_all_edge_case_long_and_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 1_000_000]),
        (None, None),
        (None, "a"),
        (5, "one"),
    ]
    slot_map = SlotMap(spark, str(tmp_path))
    slot_map.rebalance(table(spark, rows), 4)
    assigned_df = slot_map.assign(table(spark, rows))
    assert sort_rows(assigned_df.select("doc_id", "text")) == sort_rows(rows)
    assert_contiguous_positions(assigned_df.select("shard", "position").collect())
    corpus.assert_extra_columns_preserved(
        assigned_df.drop("virtual_slot", "shard", "position")
    )


def test_write_partitions_by_shard_and_sorts_by_position(spark, tmp_path):
    docs_df = table(
        spark, [*enumerate(EDGE_CASE_TEXTS * 10), (None, "no id"), (5, "one")]
    )
    slot_map = SlotMap(spark, str(tmp_path / "map"), slots=64)
    output_dir = tmp_path / "shards"
    slot_map.rebalance(docs_df, 3)
    slot_map.write(docs_df, str(output_dir))
    assigned_df = slot_map.assign(docs_df)
    assert sort_rows(
        spark.read.parquet(str(output_dir)).select(assigned_df.columns)
    ) == sort_rows(assigned_df)
    files = list(output_dir.glob("*/*.parquet"))
    assert {file.parent.name for file in files} == {"shard=0", "shard=1", "shard=2"}
    for positions in (pq.read_table(file)["position"].to_pylist() for file in files):
        assert positions == sorted(positions)


def test_rebalance_on_empty_table_distributes_slots_evenly(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path), slots=400)
    with pytest.raises(FileNotFoundError):
        slot_map.read()
    slot_map.rebalance(table(spark, []), 4)
    assert slot_map.assign(table(spark, [])).collect() == []
    assert_balanced_shards(
        slot_map.read().groupBy("shard").count().collect(), 4, within=0
    )
