"""Partition rows into bounded-size tasks, splitting hot keys into slices of consecutive rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from lanewatch.plans.sizes import repartition_for_tasks, input_bytes, task_input_bytes

SLICE = "_slice"

# A share is the target amount of input for one task. Slicing requires a second pass over the hot
# keys, so the skew threshold is two shares: four slices of half a share each.
_SLICES_PER_SHARE = 2
_MIN_SLICES_PER_KEY = 4
# Shares shrink to keep all cores busy, down to the minimum size that justifies the task overhead.
_SMALLEST_SHARE_BYTES = 256 * 1024
# Bounds the size of the collected sample and the number of broadcast split points.
_MAX_SHARES = 100_000
# Keys and slices are hash partitioned. Extra tasks leave headroom for large ones that collide.
_TASKS_PER_SHARE = 4
_MAX_TASKS = 100_000

_SAMPLE_PER_SHARE = 20
_MIN_SAMPLE = 2_000
_MIN_SAMPLE_PER_SLICE = 3
# Deliberately high, so that the initial sampling filter returns more rows than the sample needs.
_BYTES_PER_ROW = 50

# Cache samples for the lifetime of their DataFrame, so that all its scans reuse the same sample.
_sample_cache: WeakKeyDictionary[DataFrame, dict[tuple, pa.Table]] = WeakKeyDictionary()


@dataclass(frozen=True)
class Cuts:
    """Split points for hot keys; falsy if there are none.

    ``points`` has one row of ``keys`` and ``order`` values for the start of each slice. A table
    never has more than 200,000, so they are safe to broadcast. Results are correct for any choice
    of split points, so they can be reused for DataFrames derived from the sampled one.

    ``tasks`` is the :func:`estimate_task_count` of the sampled DataFrame, even if no key is hot.
    """

    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    points: pa.Table | None = None
    tasks: int | None = None

    def __bool__(self) -> bool:
        return self.points is not None and len(self.points) > 0

    def by(self, *order: str) -> "Cuts":
        """Project the split points onto the leading sort columns, renamed to ``order``."""
        if not self:
            return self
        projected = self.points.select([*self.keys, *self.order[: len(order)]])
        return replace(
            self, order=order, points=projected.rename_columns([*self.keys, *order])
        )

    def in_place(self) -> "Cuts":
        """Return split points for a later scan by finer keys, which only shuffles if it slices."""
        return self if self else NO_CUTS

    def spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by ``keys``, and additionally by slice for hot keys."""
        if self and self.tasks:
            return repartition_for_tasks(
                self.with_slice(rows), self.tasks, *keys, SLICE
            ).drop(SLICE)
        return repartition_for_tasks(rows, self.tasks, *keys)

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Filter to a superset of the hot keys' rows, with a predicate that Spark can push down."""
        return rows.filter(
            col(self.keys[0]).isin(self.points[self.keys[0]].unique().to_pylist())
        )

    def with_slice(self, rows: DataFrame, **positions: Sequence[str]) -> DataFrame:
        """Add :data:`SLICE`, the number of the key's split points at or before each row.

        Uses binary search. If ``positions`` maps output column names to SQL expressions for the
        sort columns, add a slice index for each of those instead.
        """
        cuts_by_key = self._lists()
        cuts_df = broadcast(rows.sparkSession.createDataFrame(cuts_by_key))
        sliced_df = rows.join(cuts_df, list(self.keys), "left")
        max_cuts = max(len(cuts) for cuts in cuts_by_key["_cuts"])
        for name, exprs in (positions or {SLICE: self.order}).items():
            position = ", ".join(
                f"{expr} AS {field}" for expr, field in zip(exprs, self.order)
            )
            sliced_df = sliced_df.withColumn(name, lit(0))
            for step in (1 << bit for bit in reversed(range(max_cuts.bit_length()))):
                cond = f"get(_cuts, {name} + {step - 1}) <= struct({position})"
                sliced_df = sliced_df.withColumn(
                    name, F.expr(f"{name} + if({cond}, {step}, 0)")
                )
        return sliced_df.drop("_cuts")

    def _lists(self) -> pa.Table:
        """Return one row per hot key, with its split points in ascending order as ``_cuts``."""
        points, offsets = _sort_by_key(self.points, self.keys, self.order)
        positions = points.select(list(self.order)).to_struct_array().combine_chunks()
        hot_keys = points.select(list(self.keys)).take(offsets[:-1])
        return hot_keys.append_column(
            "_cuts", pa.ListArray.from_arrays(offsets, positions)
        )


# For data with few rows per key, such as one row per minute of a game.
NO_CUTS = Cuts()


def find_cuts(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Cuts:
    """Sample ``rows`` to find keys far above the target task size, and split them evenly.

    Sampling filters on a hash of the last ``order`` column, which Spark evaluates before decoding
    a feed. The split points also apply to any derived DataFrame that retains the columns, and to
    any finer key: those computed for a game's messages also work for its teams' snapshots.
    """
    size = input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shares = cores
    if size is not None:
        shares = max(
            size // task_input_bytes(rows), min(cores, size // _SMALLEST_SHARE_BYTES), 1
        )
    shares = min(shares, _MAX_SHARES)
    sample = _sample(
        rows, keys, order, max(_SAMPLE_PER_SHARE * shares, _MIN_SAMPLE), size
    )
    slice_size = max(
        math.ceil(len(sample) / (shares * _SLICES_PER_SHARE)), _MIN_SAMPLE_PER_SLICE
    )
    sample, offsets = _sort_by_key(sample.drop_null(), keys, order)
    counts = np.diff(offsets)
    index_in_key = np.arange(len(sample)) - np.repeat(offsets[:-1], counts)
    is_hot = np.repeat(counts > slice_size * _MIN_SLICES_PER_KEY, counts)
    points = sample.filter(
        is_hot & (index_in_key > 0) & (index_in_key % slice_size == 0)
    )
    return Cuts(keys, order, points, estimate_task_count(rows))


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the tasks needed to sort ``rows``; None if one per core suffices or size is unknown.

    Spark sizes partitions by compressed shuffle bytes. Feed rows are ten times larger in memory,
    and each sort in a stage buffers another copy, so those tasks would need gigabytes.
    """
    task_bytes = max(task_input_bytes(rows) // _TASKS_PER_SHARE, _SMALLEST_SHARE_BYTES)
    num_tasks = min(math.ceil((input_bytes(rows) or 0) / task_bytes), _MAX_TASKS)
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def reuse_cached_samples(source_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``rows``, sharing the sample cache of ``source_df``, which holds the same records."""
    _sample_cache[rows] = _sample_cache.setdefault(source_df, {})
    return rows


def _sample(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_rows: int,
    size: int | None,
) -> pa.Table:
    cache = _sample_cache.setdefault(rows, {})
    cache_key = (*order, num_rows)
    if cache_key not in cache or not set(keys) <= set(cache[cache_key].column_names):
        row_hash = F.expr(f"xxhash64({order[-1]}) / pow(2, 64) + 0.5")
        sampled = (
            rows.filter(row_hash < num_rows * _BYTES_PER_ROW / size) if size else rows
        )
        cache[cache_key] = (
            sampled.select(*keys, *order).orderBy(row_hash).limit(num_rows).toArrow()
        )
    return cache[cache_key].select([*keys, *order])


def _sort_by_key(
    table: pa.Table, keys: Sequence[str], order: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted ``table`` and each key's start offset, with the row count appended."""
    table = table.sort_by([(name, "ascending") for name in (*keys, *order)])
    is_start = np.zeros(len(table) + 1, bool)
    is_start[[0, -1]] = True
    for values in (table[name].to_numpy() for name in keys):
        is_start[1:-1] |= values[1:] != values[:-1]
    return table, np.flatnonzero(is_start).astype(np.int32)
