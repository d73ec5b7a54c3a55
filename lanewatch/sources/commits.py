"""Parquet tables with atomic, idempotent commits, so failed or retried writes are safe.

A commit is written to a hidden staging folder and becomes visible to readers when it is renamed.
Nothing is overwritten, and a writer deletes only its own commits, on request. Each table supports
one writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType

from lanewatch.plans.reuse import materialize, prepare_for_reuse
from lanewatch.sources.folders import Folder, ManagedFolder, scratch_scope

Schema = StructType | str

_MAX_IN_LIST_KEYS = 256
_METADATA_FILE = "note.json"


class CommitLog:
    """A log of numbered commits, stored as ``<label>=<commit_id>`` in one folder."""

    def __init__(self, spark: SparkSession, path: str, label: str = "commit"):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._prefix = f"{label}="
        self._own: dict[int, ManagedFolder] = {}

    def numbers(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        names = (name for name in self._folder.names() if name.startswith(self._prefix))
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def path(self, commit_id: int) -> str:
        """Return the path of the given commit."""
        return self._folder / f"{self._prefix}{commit_id}"

    def has(self, commit_id: int) -> bool:
        """Return whether the given commit is complete."""
        return self._folder.contains(f"{self._prefix}{commit_id}")

    def write(
        self, df: DataFrame, commit_id: int, options: Mapping[str, str] | None = None
    ) -> None:
        """Write ``df`` as the given commit, unless that commit already exists."""
        writer = df.write.options(**options or {})
        self._commit(commit_id, lambda folder: writer.parquet(folder.path))

    def write_note(self, value: object, commit_id: int) -> None:
        """Write a small JSON ``value`` as the given commit, unless that commit already exists."""
        self._commit(
            commit_id,
            lambda folder: folder.write_text(_METADATA_FILE, json.dumps(value)),
        )

    def read_note(self, commit_id: int) -> object:
        """Read the JSON value stored in the given commit."""
        return json.loads(
            Folder(self._spark, self.path(commit_id)).read_text(_METADATA_FILE)
        )

    def release_before(self, commit_id: int) -> None:
        """Delete the commits before ``commit_id`` that this instance wrote."""
        for expired_id in [owned_id for owned_id in self._own if owned_id < commit_id]:
            self._own.pop(expired_id).release()

    def _commit(self, commit_id: int, write_fn: Callable[[Folder], None]) -> None:
        if not self.has(commit_id):
            staging_folder = ManagedFolder(self._spark, self._folder.path, "_writing")
            write_fn(staging_folder)
            staging_folder.publish_as(f"{self._prefix}{commit_id}")
            self._own[commit_id] = staging_folder

    def read(self, commit_id: int, schema: Schema | None = None) -> DataFrame:
        """Read the given commit as a DataFrame."""
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(self.path(commit_id))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path``, and read that version back."""
    commit_log = CommitLog(df.sparkSession, path, "version")
    version = max(commit_log.numbers(), default=0) + 1
    commit_log.write(df, version)
    return commit_log.read(version, df.schema)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that :func:`publish` wrote to ``path``."""
    commit_log = CommitLog(spark, path, "version")
    versions = commit_log.numbers()
    if not versions:
        raise FileNotFoundError(f"no table has been published at {path}")
    return commit_log.read(versions[-1])


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered loads.

    Each load writes only its changed rows (``delta=<load_id>``), and reads return the latest row
    per key. After ``max_deltas`` such loads the table is compacted into a new base
    (``base=<load_id>``), and older commits are no longer read.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_deltas: int = 16
    ):
        self._spark = spark
        self._keys = list(keys)
        self._max_deltas = max_deltas
        self._bases = CommitLog(spark, path, "base")
        self._deltas = CommitLog(spark, path, "delta")

    def last_load(self) -> int | None:
        """Return the ID of the latest completed load, or None if there is none."""
        return max((load_id for _, load_id in self._current()), default=None)

    def read(self, schema: Schema, as_of: int | None = None) -> DataFrame:
        """Read the table as of the given load, by default the latest completed one."""
        commit_dfs = [
            commit_log.read(load_id, schema).withColumn("_age", lit(-index))
            for index, (commit_log, load_id) in enumerate(self._current(as_of))
        ]
        if len(commit_dfs) < 2:
            return (
                commit_dfs[0].drop("_age")
                if commit_dfs
                else empty_table(self._spark, schema)
            )
        latest_first = Window.partitionBy(*self._keys).orderBy("_age")
        return (
            reduce(DataFrame.unionByName, commit_dfs)
            .withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def upsert(
        self,
        updates: DataFrame,
        load_id: int,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        keep: str = "true",
    ) -> None:
        """Upsert ``updates``, one row per key; a no-op unless ``load_id`` exceeds the last load's.

        By default an update replaces the existing row. If ``merge`` is given, it receives the
        updates and their matching existing rows, and must return one row per key. During
        compaction, unchanged rows are retained only if they satisfy the SQL predicate ``keep``.
        """
        active_commits = self._current()
        if active_commits and load_id <= active_commits[-1][1]:
            return
        is_base = not 0 < len(active_commits) <= self._max_deltas
        with scratch_scope():
            if active_commits and merge:
                updates = materialize(updates)
                target = self.read(updates.schema).filter(
                    build_key_pruning_filter(updates, self._keys[0])
                )
                updates = merge(
                    updates.unionByName(target.join(updates, self._keys, "left_semi"))
                )
            if active_commits and is_base:
                updates = prepare_for_reuse(updates, *self._keys, balanced=True)
                target = self.read(updates.schema).filter(keep)
                updates = updates.unionByName(
                    target.join(updates, self._keys, "left_anti")
                )
            commit_log = self._bases if is_base else self._deltas
            commit_log.write(updates.sortWithinPartitions(*self._keys), load_id)

    def release_before(self, load_id: int) -> None:
        """Delete this instance's commits that aren't needed to read the table as of ``load_id``."""
        for _, base_id in self._current(load_id)[:1]:
            self._bases.release_before(base_id)
            self._deltas.release_before(base_id)

    def _current(self, as_of: int | None = None) -> list[tuple[CommitLog, int]]:
        """Return the latest base commit and its subsequent deltas, oldest first."""
        base_ids, delta_ids = (
            [
                load_id
                for load_id in commit_log.numbers()
                if as_of is None or load_id <= as_of
            ]
            for commit_log in (self._bases, self._deltas)
        )
        if not base_ids:
            return []
        active_deltas = [
            (self._deltas, load_id) for load_id in delta_ids if load_id > base_ids[-1]
        ]
        return [(self._bases, base_ids[-1]), *active_deltas]


def build_key_pruning_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet data-skipping predicate matching a superset of the ``key`` values in ``df``.

    Keys mostly increase over time, so the lowest values, which come from late data, go in an IN
    list and a range covers all higher ones. Only the tail of a file sorted by key is then scanned.
    """
    min_keys = (
        df.select(key)
        .distinct()
        .orderBy(key)
        .limit(_MAX_IN_LIST_KEYS)
        .toArrow()[0]
        .to_pylist()
    )
    return (
        col(key).isin(min_keys) | (col(key) > lit(min_keys[-1]))
        if min_keys
        else lit(False)
    )
