"""Helpers for avoiding recomputation in Spark."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, struct

from lanewatch.sources.folders import Folder, ManagedFolder, create_scratch_folder

# Parquet options for tables with one row per feed record.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


def evaluate_once(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add expensive ``columns`` (Columns or SQL) so that downstream filters don't recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. It can't do that through a generator, so a single-row generator emits the columns.
    """
    fields = [
        expr(f"{column} AS {name}") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]
    packed = rows.withColumn("_packed", array(struct(*fields)))
    return packed.selectExpr("* EXCEPT (_packed)", "inline_outer(_packed)")


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared scratch space that survives executor loss."""
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "rows"), options
    )


class IterationMaterializer:
    """Like :func:`materialize`, but for loops: deletes each table once the next one is written."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous iteration's table."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        materialized = _write_and_read_back(rows, folder)
        if self._folder is not None:
            self._folder.release()
        self._folder = folder
        return materialized


def _write_and_read_back(
    rows: DataFrame, folder: Folder, options: Mapping | None = None
) -> DataFrame:
    rows.write.options(**options or {}).parquet(folder / "table")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder / "table")


def prepare_for_reuse(
    rows: DataFrame, *keys: str, balanced: bool, tasks: int | None = None
) -> DataFrame:
    """Prepare ``rows`` for multiple consumers in one query, most of which group by ``keys``.

    If the keys are ``balanced``, all consumers reuse one shuffle, into ``tasks`` partitions if
    given. Otherwise a hot key would skew that shuffle, so the rows are materialized instead.
    """
    if not balanced:
        return materialize(rows)
    # Spark only reuses identical shuffles. Packing blocks per-consumer column pruning below this
    # one, and a condition that is opaque to the optimizer blocks predicate pushdown.
    packed = array(struct(*(name for name in rows.columns if name not in keys)))
    partitioning = (tasks, *keys) if tasks else keys
    return (
        rows.select(*keys, packed.alias("_packed"))
        .repartition(*partitioning)
        .selectExpr(*keys, "inline_outer(if(spark_partition_id() >= 0, _packed, NULL))")
        .select(*rows.columns)
    )
