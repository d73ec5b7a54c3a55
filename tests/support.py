"""Helpers for building small test datasets and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs import discover_jobs, sql
from lanewatch.plans.sizes import TASK_INPUT_SETTING
from lanewatch.properties import PROPERTIES
from lanewatch.streaming.catalog import STREAM_JOBS

START = datetime(2024, 1, 1)
ALWAYS_SLICE = {TASK_INPUT_SETTING: "1"}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_FIELDS = {"seq": pa.int64(), "shard": pa.int32(), "shard_offset": pa.int64()}
_PAYLOAD_FIELDS = {"record_time": _TIMESTAMP_TYPE, "payload": pa.string()}
_TABLE_SCHEMAS = {
    "hero_feed": {**_RECORD_FIELDS, "game_key": pa.int64(), **_PAYLOAD_FIELDS},
    "combat_feed": {**_RECORD_FIELDS, "game_key": pa.int64(), **_PAYLOAD_FIELDS},
    "output_feed": {**_RECORD_FIELDS, "run_id": pa.int64(), **_PAYLOAD_FIELDS},
    "run_events": {
        "run_id": pa.int64(),
        "job_name": pa.string(),
        "event_kind": pa.string(),
        "event_time": _TIMESTAMP_TYPE,
        "num_input_rows": pa.int64(),
    },
    "match_outcomes": {"game": pa.int64(), "winner_team": pa.int32()},
    "xml_files": {
        "doc_id": pa.int64(),
        "file_path": pa.string(),
        "xml_text": pa.string(),
    },
}
_PROPERTY_KEYS = {prop.column: prop.key for prop in PROPERTIES}
_DEFAULT_HERO_PROPERTIES = dict(
    zip(_PROPERTY_KEYS, (0, 1, 0, 500, 0, 100, 120, 10.5, 20.25, 2, 40, 50, 10, 20, 30))
)


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def make_initialize_line(hero: str, game: int = 1, **values) -> str:
    """Build a feed line that sets all hero properties, with ``values`` overriding the defaults."""
    pairs = "/".join(
        f"{_PROPERTY_KEYS[name]}/{value}"
        for name, value in (_DEFAULT_HERO_PROPERTIES | values).items()
    )
    return f"initialize/{game}/ent_unit_hero_{hero}/{pairs}"


def update(hero: str, game: int = 1, **change) -> str:
    """Build a feed line that updates one hero property."""
    ((name, value),) = change.items()
    return f"update/{game}/ent_unit_hero_{hero}/{_PROPERTY_KEYS[name]}/{value}"


def make_damage_line(attacker: str, target: str, amount: object, game: int = 1) -> str:
    """Build a feed line for a hero-to-hero damage event."""
    return f"{game}/damage/npc_dota_hero_{attacker}/npc_dota_hero_{target}/{amount}"


def feed(
    records: Sequence[tuple[float, str | None]], first_seq: int = 1
) -> list[tuple]:
    """Build feed rows from ``(seconds, payload)`` records given in arrival order."""
    numbered = enumerate(records, first_seq)
    return [
        (seq, 0, seq, None, timestamp_at(seconds), payload)
        for seq, (seconds, payload) in numbered
    ]


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of ``table_name``."""
    schema = pa.schema(_TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in _TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in _TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_expected_result(data_dir: str, name: str) -> pa.Table:
    """Return the DuckDB result of the reference SQL statement called ``name``."""
    return run_duckdb_query(data_dir, sql.build_statement(name))


def to_normalized_table(df: DataFrame) -> pa.Table:
    """Convert to Arrow with naive UTC timestamps, matching DuckDB and :func:`timestamp_at`."""
    table = df.toArrow()
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields))


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the selected ``columns`` (all by default) as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else to_normalized_table(result)
    table = table.select(columns or table.column_names)
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    actual = result if isinstance(result, pa.Table) else to_normalized_table(result)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_cols = [
        field.name for field in expected.schema if field.type == pa.float64()
    ]
    exact_cols = [name for name in expected.column_names if name not in double_cols]
    for row, expected_row in zip(
        to_sorted_rows(actual, *exact_cols, *double_cols),
        to_sorted_rows(expected, *exact_cols, *double_cols),
    ):
        if row != expected_row:
            assert row[: len(exact_cols)] == expected_row[: len(exact_cols)]
            assert all(
                map(_is_close, row[len(exact_cols) :], expected_row[len(exact_cols) :])
            ), (row, expected_row)


def assert_approx_nearest_neighbors(
    matches: Sequence[tuple], ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray
) -> None:
    """Assert that each of the sorted ``ids`` has a valid neighbor in a different group.

    At least 90% of the sampled matches must be within 1.25x the exact nearest-neighbor distance.
    """
    query_ids, query_groups, neighbor_ids, neighbor_groups, distances = map(
        np.array, zip(*matches)
    )
    neighbor_idx = np.searchsorted(ids, neighbor_ids)
    assert (
        (query_ids == ids).all()
        and (query_groups == groups).all()
        and (ids[neighbor_idx] == neighbor_ids).all()
    )
    assert (neighbor_groups == groups[neighbor_idx]).all() and (
        neighbor_groups != groups
    ).all()
    assert np.allclose(
        distances, np.linalg.norm(vectors - vectors[neighbor_idx], axis=1), rtol=1e-12
    )
    min_distances = [
        np.linalg.norm(vectors[groups != group] - vector, axis=1).min()
        for group, vector in zip(groups[::7], vectors[::7])
    ]
    assert np.mean(distances[::7] <= 1.25 * np.array(min_distances)) >= 0.9


def run_concurrently(tasks: Mapping[str, Callable[[], DataFrame]]) -> dict[str, Future]:
    """Run all ``tasks`` and return completed futures of their Arrow tables, keyed by name.

    Tasks run in a thread pool because small jobs spend most of their time waiting.
    """
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda task=task: to_normalized_table(task()))
            for name, task in tasks.items()
        }


def run_jobs(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named jobs with :func:`run_concurrently`.

    Streaming jobs use two micro-batches so that state is carried across batches.
    """
    jobs = {
        name: partial(job, batches=2) if name in STREAM_JOBS else job
        for name, job in discover_jobs().items()
    }
    return run_concurrently(
        {name: partial(jobs[name], spark, data_dir) for name in names}
    )


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameters of the module's selected tests that use the calling fixture."""
    return sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if request.fixturename in item.fixturenames
            and item.module is request.module
        }
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_close(value: float | None, other: float | None) -> bool:
    if value is None or other is None:
        return value is other
    both_nan = math.isnan(value) and math.isnan(other)
    return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
