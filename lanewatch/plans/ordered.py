"""Skew-resistant running aggregates over the ordered rows of each key.

A plain window sorts all rows of a key in a single task. :func:`scan` returns the same result, but
splits every hot key into slices of consecutive rows:

1. Sampling finds the keys that are too large for one task, and where to split them. Cuts fall
   between rows rather than timestamps, so slices stay balanced even if rows cluster in time.
2. Each slice is aggregated to one summary row before any shuffle. A window over the summaries gives
   the running values at the start of each slice.
3. These values are prepended to their slice as a seed row, and a window per slice computes the
   final values.

Sampling affects only the partitioning, never the result. Without hot keys, this reduces to a plain
window. In both cases, a larger input increases the number of tasks rather than their size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    last,
    lit,
    when,
)

from lanewatch.plans.reuse import materialize
from lanewatch.plans.sizes import repartition_for_tasks
from lanewatch.plans.slices import SLICE, Cuts, find_cuts

_IS_SEED = "_is_seed"

_last = partial(last, ignorenulls=True)


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value``, or its next non-null value if ``looks_ahead`` is set.

    ``combine`` must give the same result over partial aggregates as over the original rows.
    """

    value: Column | str
    combine: Callable[[Column | str], Column]
    depends_on_order: bool = False
    includes_current: bool = True
    looks_ahead: bool = False

    def before(self) -> "Running":
        """Return the same aggregate over preceding rows only; it is null on a key's first row."""
        return replace(self, includes_current=False)

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as a window expression."""
        if self.looks_ahead:
            # Linear time, unlike a frame over the following rows, which Spark rescans for each row.
            return expr(f"lead({self.value}) IGNORE NULLS").over(window)
        frame_end = Window.currentRow if self.includes_current else -1
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return self.combine(self.value).over(frame)


def latest(value: Column | str) -> Running:
    """Return the most recent non-null value (forward fill)."""
    return Running(value, _last, depends_on_order=True)


def previous(value: Column | str) -> Running:
    """Return the most recent non-null value before the current row."""
    return latest(value).before()


def following(name: str) -> Running:
    """Return the first non-null value of the column ``name`` after the current row."""
    return replace(previous(name), looks_ahead=True)


def total(value: Column | str) -> Running:
    """Return the running sum."""
    return Running(value, F.sum)


def maximum(value: Column | str) -> Running:
    """Return the running maximum."""
    return Running(value, F.max)


def all_bits(value: Column | str) -> Running:
    """Return the running bitwise OR."""
    return Running(value, bit_or)


def last_non_null(value: str, order: Sequence[str], backwards: bool = False) -> Column:
    """Aggregate to the last non-null ``value`` by ``order``, or the first if ``backwards``."""
    sort_key = f"struct({', '.join(order)})"
    agg_function = "min_by" if backwards else "max_by"
    return expr(
        f"{agg_function}({value}, if({value} IS NULL, NULL, {sort_key})) AS {value}"
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: Cuts | None = None,
    /,
    *,
    backwards: bool = False,
    tell_slice: bool = False,
    **running: Running,
) -> DataFrame:
    """Add or replace the ``running`` columns, partitioned by ``keys`` and sorted by ``order``.

    ``cuts`` is the result of ``slices.find_cuts`` on the source table. If it is omitted, ``rows``
    is sampled instead, which is suitable when it is read directly from a table.

    With ``tell_slice``, sliced output keeps ``SLICE`` and can be grouped by it without a shuffle.
    """
    cuts = find_cuts(rows, keys, order) if cuts is None else cuts
    direction = desc if backwards else asc
    if not cuts:
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return _apply_window(cuts.spread(rows, keys), window, running)

    output_columns = dict.fromkeys(
        [*rows.columns, *running, *([SLICE] if tell_slice else [])]
    )
    rows, running = _with_input_columns(rows, [*keys, *order, SLICE], running)
    seed_aggs = {agg.value: agg.before() for agg in running.values()}
    summaries = (
        cuts.with_slice(cuts.hot_rows(rows))
        .groupBy(*keys, SLICE)
        .agg(*(_slice_aggregate(agg, order, backwards) for agg in seed_aggs.values()))
    )
    summary_window = Window.partitionBy(*keys).orderBy(direction(SLICE))
    seeds = _apply_window(summaries, summary_window, seed_aggs)
    # Materialize the seeds; otherwise each chained scan would double the plan size.
    seeds = materialize(seeds.withColumn(_IS_SEED, lit(True)))
    seeded = cuts.with_slice(rows).unionByName(seeds, allowMissingColumns=True)
    seeded = repartition_for_tasks(seeded, cuts.tasks, *keys, SLICE)
    window = Window.partitionBy(*keys, SLICE).orderBy(
        asc_nulls_last(_IS_SEED), *map(direction, order)
    )
    values = {name: _seeded_running_value(agg, window) for name, agg in running.items()}
    return seeded.withColumns(values).filter(isnull(_IS_SEED)).select(*output_columns)


def _with_input_columns(
    rows: DataFrame, reserved: Sequence[str], running: Mapping[str, Running]
) -> tuple[DataFrame, dict[str, Running]]:
    """Give each aggregate an input column that can also hold its seeds, adding as few as possible.

    A shuffle to many tasks buffers a whole input split, so every copied column costs memory.
    """
    available = set(rows.columns) - set(reserved)
    input_names = {}
    new_columns = {}
    rewritten_aggs = {}
    for name, agg in running.items():
        value = agg.value if isinstance(agg.value, str) else id(agg.value)
        input_key = (value, agg.combine, agg.looks_ahead)
        if input_key not in input_names:
            # A sum may have a wider type than its input column.
            if value in available and agg.combine is not F.sum:
                available.remove(value)
                input_names[input_key] = value
            else:
                input_names[input_key] = f"_input_{name}"
                new_columns[input_names[input_key]] = _as_column(agg.value)
        rewritten_aggs[name] = replace(agg, value=input_names[input_key])
    return rows.withColumns(new_columns), rewritten_aggs


def _apply_window(
    rows: DataFrame, window: WindowSpec, running: Mapping[str, Running]
) -> DataFrame:
    return rows.withColumns({name: agg.over(window) for name, agg in running.items()})


def _seeded_running_value(agg: Running, window: WindowSpec) -> Column:
    """Return the running value in a slice. Look-aheads get later slices' values from the seed."""
    if not agg.looks_ahead:
        return agg.over(window)
    seed_value = latest(when(col(_IS_SEED), col(agg.value)))
    return coalesce(agg.over(window), seed_value.over(window))


def _slice_aggregate(agg: Running, order: Sequence[str], backwards: bool) -> Column:
    if agg.depends_on_order:
        return last_non_null(agg.value, order, backwards != agg.looks_ahead)
    return agg.combine(agg.value).alias(agg.value)


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
