"""Tests for published and merged tables: idempotent reruns, partial failures and scratch space."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from lanewatch.jobs import combat, feeds, heroes
from lanewatch.operators import loads
from lanewatch.sources.commits import KeyedTable, publish, read_published
from lanewatch.sources.folders import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    scratch_scope,
)
from lanewatch.sources.tables import read_table
from tests.support import (
    assert_results_equal,
    write_data_dir,
    get_expected_result,
    feed,
    to_sorted_rows,
    update,
)

TARGET_TABLES_BY_JOB = {
    "hero_state_upsert": loads.HERO_STATES,
    "damage_windows_merge": loads.DAMAGE_WINDOWS,
}


def with_failing_column(df, column):
    """Replace ``column`` with an expression that raises an error when evaluated."""
    return df.withColumn(column, expr(f"if(rand() < 2, raise_error('lost'), {column})"))


@pytest.mark.parametrize(
    "job",
    [feeds.combat_events, heroes.hero_snapshots, combat.attack_efficiency_backfill],
)
def test_rerun_is_idempotent(spark, odd, tmp_path, job):
    for _ in range(2):
        job(spark, odd, output=str(tmp_path))
    assert_results_equal(
        read_published(spark, str(tmp_path)), get_expected_result(odd, job.__name__)
    )


def test_failed_publish_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        publish(with_failing_column(spark.range(9), "id"), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "merge", [None, lambda df: df.groupBy("key").agg(expr("sum(n) n"))]
)
def test_keyed_table_upserts_across_compaction(spark, tmp_path, merge):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_deltas=1)
    expected = {}
    for load_id in range(-1, 3):
        changes_df = spark.range(load_id, load_id + 2).selectExpr(
            "id AS key", f"{load_id + 5}L AS n"
        )
        table.upsert(changes_df, load_id, merge)
        table.upsert(changes_df, load_id, merge)
        for key in (load_id, load_id + 1):
            expected[key] = load_id + 5 + (expected.get(key, 0) if merge else 0)
        assert to_sorted_rows(table.read(changes_df.schema)) == sorted(expected.items())
    assert sorted(os.listdir(tmp_path)) == ["base=-1", "base=1", "delta=0", "delta=2"]
    assert table.read(changes_df.schema, as_of=0).count() == 3
    KeyedTable(spark, str(tmp_path), ["key"]).release_before(2)
    table.release_before(0)
    assert len(os.listdir(tmp_path)) == 4
    table.release_before(1)
    assert sorted(os.listdir(tmp_path)) == ["base=1", "delta=2"]


@pytest.mark.parametrize(
    "name, source", list(zip(TARGET_TABLES_BY_JOB, ["hero_feed", "combat_feed"]))
)
def test_handles_failed_repeated_and_overlapping_loads(
    spark, odd, tmp_path, name, source
):
    table = TARGET_TABLES_BY_JOB[name]
    path = str(tmp_path)
    source_df = read_table(spark, odd, source)
    first_load, second_load, *_ = loads.split_into_loads(source_df, 5)
    table.apply(first_load, path)
    rows_before = to_sorted_rows(table.read(spark, path))
    with pytest.raises(Exception, match="lost"):
        table.apply(with_failing_column(second_load, "payload"), path)
    table.apply(first_load, path)
    assert to_sorted_rows(table.read(spark, path)) == rows_before
    table.apply(source_df, path)
    table.apply(second_load, path)
    assert_results_equal(table.read(spark, path), get_expected_result(odd, name))


def test_rejects_previously_skipped_load(spark, odd, tmp_path):
    first_load, second_load, third_load = loads.split_into_loads(
        read_table(spark, odd, "combat_feed"), 3
    )
    for load in (first_load, third_load):
        loads.DAMAGE_WINDOWS.apply(load, str(tmp_path))
    with pytest.raises(ValueError, match="never saw"):
        loads.DAMAGE_WINDOWS.apply(second_load, str(tmp_path))


def test_late_message_overwrites_only_older_values(spark, tmp_path):
    records = [
        (10, update("A", health=1)),
        (30, update("A", level=3)),
        (20, update("A", health=2)),
        (20, update("A", level=2)),
    ]
    state_df = heroes.hero_state_upsert(
        spark, write_data_dir(tmp_path, hero_feed=feed(records))
    )
    assert to_sorted_rows(
        state_df, "health", "level", "xp", "last_seq", "messages"
    ) == [(2, 3, None, 2, 4)]


def test_scratch_uses_shared_folder_and_scope_removes_only_its_own_dirs(spark):
    outer_dir = Path(create_scratch_folder(spark, "test").absolute_path())
    with scratch_scope():
        inner_dir = Path(create_scratch_folder(spark, "test").absolute_path())
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()
    if shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        assert shared_dir.rstrip("/").endswith(str(outer_dir.parent))
