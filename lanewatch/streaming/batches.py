"""Micro-batches of a streaming job, and the state tables persisted between them.

Spark's stateful operators send all of a key's rows in a micro-batch to one task, and one hero may
account for a third of the feed. Order-dependent jobs therefore run the batch operators on each
micro-batch instead, which slice hot keys and stay in the JVM. State from earlier batches is
prepended as *seed* rows. Their ``seq`` and timestamp are null, so they sort first and are easy to
filter out.

All state is committed under the batch ID, and a batch reads only the commits of earlier batches.
Retries are therefore idempotent: a rerun starts from the same state and changes nothing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from lanewatch.sources.commits import (
    CommitLog,
    KeyedTable,
    Schema,
    build_key_pruning_filter,
)


def drop_seed_rows(df: DataFrame) -> DataFrame:
    """Drop seed rows, keeping only those derived from the current batch's records."""
    return df.filter("seq IS NOT NULL")


class StateStore:
    """The state of one job run, persisted under ``path``."""

    def __init__(self, spark: SparkSession, path: str, max_deltas: int = 16):
        self._spark = spark
        self._path = path
        self._max_deltas = max_deltas
        self._parts: dict[str, KeyedTable | CommitLog] = {}

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Get or create a keyed state table that each batch upserts into."""
        table = KeyedTable(self._spark, f"{self._path}/{name}", keys, self._max_deltas)
        return self._parts.setdefault(name, table)

    def commits(self, name: str) -> CommitLog:
        """Get or create a commit log for state that each batch replaces in full."""
        return self._parts.setdefault(
            name, CommitLog(self._spark, f"{self._path}/{name}", "batch")
        )

    def release_before(self, batch_id: int) -> None:
        """Delete this run's commits that aren't needed for the state as of ``batch_id``."""
        for store in self._parts.values():
            store.release_before(batch_id)


@dataclass
class Batch:
    """The raw ``records`` of micro-batch ``number``, each tagged with its ``feed`` name."""

    number: int
    records: DataFrame
    memory: StateStore
    # State TTL: a hero inactive for longer than this has its properties reset. None disables it.
    forget_after: timedelta | None = None
    # Deferred writes that must finish before the batch ends; they can run concurrently with the
    # sink write.
    pending: list[Callable[[], None]] = field(default_factory=list)

    def feed(self, name: str) -> DataFrame:
        """Return the records of one feed, excluding the end-of-replay marker."""
        return self.records.filter((col("feed") == name) & isnotnull("seq"))

    def ended_feeds(self) -> DataFrame:
        """Return the ``feed`` name of each recording that ends in this batch."""
        return self.records.filter("seq IS NULL").select("feed")

    def recall(
        self, name: str, keys: Sequence[str], schema: Schema, df: DataFrame
    ) -> DataFrame:
        """Read prior state, pruned to a superset of the rows whose first key appears in ``df``."""
        state_df = self.memory.table(name, keys).read(schema, as_of=self.number - 1)
        return (
            state_df.filter(build_key_pruning_filter(df, keys[0]))
            if self.number
            else state_df
        )

    def remember(
        self, name: str, keys: Sequence[str], df: DataFrame, keep: str = "true"
    ) -> None:
        """Queue an upsert of ``df`` into a state table. Old rows failing ``keep`` may be evicted."""
        table = self.memory.table(name, keys)
        self.pending.append(partial(table.upsert, df, self.number, keep=keep))

    def hold(
        self,
        name: str,
        new_df: DataFrame,
        retention_filter: Column,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Commit ``new_df`` and the buffered rows matching ``retention_filter``; read them back.

        ``is_new`` distinguishes the two. ``combine`` can aggregate the rows before the write.
        """
        commit_log = self.memory.commits(name)
        buffer_df = new_df.withColumn("is_new", lit(True))
        if self.number:
            previous_df = commit_log.read(self.number - 1, new_df.schema).filter(
                retention_filter
            )
            buffer_df = buffer_df.union(previous_df.withColumn("is_new", lit(False)))
        buffer_df = combine(buffer_df)
        commit_log.write(buffer_df, self.number)
        return commit_log.read(self.number, buffer_df.schema)

    def last_note(self, name: str) -> dict:
        """Return the previous batch's metadata, or an empty dict for the first batch."""
        return (
            self.memory.commits(name).read_note(self.number - 1) if self.number else {}
        )

    def note(self, name: str, metadata: dict) -> None:
        """Write a small ``metadata`` dict as JSON for the next batch to read."""
        self.memory.commits(name).write_note(metadata, self.number)
