"""Size-balanced sharding based on a fixed number of virtual slots.

Each record id is hashed to one of several thousand slots, and that slot never changes. A persisted,
versioned map assigns slots to shards. Rebalancing measures the bytes per slot and updates the map,
moving slots only when necessary. Records are processed entirely with the DataFrame API; only the
fixed-size per-slot totals are collected or broadcast.

Every row is assigned a shard. Duplicate ids share a slot, and rows with a null id are hashed by
size. A null size counts as 0. Slots are never split, so shards are balanced to within the size of
one slot.
"""

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from lanewatch.sources.commits import CommitLog

RECORD_OVERHEAD_BYTES = 16

_MAP_SCHEMA = "virtual_slot int, shard int"


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    text_bytes = coalesce(octet_length(text.cast("string")), lit(0))
    return text_bytes.cast("long") + RECORD_OVERHEAD_BYTES


class SlotMap:
    """A versioned slot-to-shard map stored in the directory ``path``.

    The first version fixes the number of ``slots``. Allow at least 100 slots per shard at the
    largest expected shard count. Methods that take a DataFrame weight its rows by ``size``, which
    defaults to the :func:`record_size` of the ``text`` column.
    """

    def __init__(self, spark: SparkSession, path: str, slots: int = 8192):
        self._spark = spark
        self._versions = CommitLog(spark, path, "version")
        self.slots = self.read().count() if self.versions() else slots

    def versions(self) -> list[int]:
        """Return the stored version numbers in ascending order, starting at 1."""
        return self._versions.numbers()

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``virtual_slot, shard`` for ``version``, which defaults to the latest."""
        if not self.versions():
            raise FileNotFoundError("the map has no version yet; call rebalance first")
        return self._versions.read(version or self.versions()[-1], _MAP_SCHEMA)

    def rebalance(
        self,
        df: DataFrame,
        num_shards: int,
        size: Column | None = None,
        tolerance: float = 0.01,
    ) -> int:
        """Write a new version that balances ``df`` across ``num_shards`` and return its number.

        A shard keeps all its slots unless it is more than ``tolerance`` above the mean.
        """
        if not 1 <= num_shards <= self.slots:
            raise ValueError(f"shards must be between 1 and {self.slots}")
        slot_sizes_df = (
            self._slotted(df, size).groupBy("virtual_slot").agg(F.sum("size"))
        )
        slot_sizes = dict(slot_sizes_df.collect())
        old_assignments = dict(self.read().collect()) if self.versions() else {}
        new_assignments = rebalance_slots(
            [old_assignments.get(slot) for slot in range(self.slots)],
            [slot_sizes.get(slot, 0) for slot in range(self.slots)],
            num_shards,
            tolerance,
        )
        exploded = posexplode(from_json(lit(str(new_assignments)), "array<int>"))
        map_df = self._spark.range(0, 1, 1, 1).select(
            exploded.alias("virtual_slot", "shard")
        )
        version = max(self.versions(), default=0) + 1
        self._versions.write(map_df, version)
        return version

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return ``virtual_slot, source, target`` for slots reassigned between two versions."""
        source_df = self.read(old_version).withColumnRenamed("shard", "source")
        target_df = self.read(new_version).withColumnRenamed("shard", "target")
        return source_df.join(target_df, "virtual_slot").filter("source != target")

    def assign(
        self, df: DataFrame, size: Column | None = None, version: int | None = None
    ) -> DataFrame:
        """Add ``virtual_slot, shard, position`` to ``df``, replacing any columns with those names.

        ``position`` is a contiguous, zero-based row index within the shard, ordered by slot and id.
        Rows are numbered per slot and offset by the row counts of the preceding slots, so no task
        sorts a whole shard.
        """
        slotted_df = self._slotted(df, size)
        running_count = F.sum("count").over(
            Window.partitionBy("shard").orderBy("virtual_slot")
        )
        offsets_df = (
            slotted_df.groupBy("virtual_slot")
            .count()
            .join(broadcast(self.read(version)), "virtual_slot")
            .select(
                "virtual_slot", "shard", (running_count - col("count")).alias("start")
            )
        )
        slot_row_number = row_number().over(
            Window.partitionBy("virtual_slot").orderBy("row.doc_id", "size")
        )
        assigned_row = (
            col("row")
            .withField("virtual_slot", col("virtual_slot"))
            .withField("shard", col("shard"))
            .withField("position", col("start") + col("in_slot") - 1)
        )
        numbered_df = slotted_df.withColumn("in_slot", slot_row_number).join(
            broadcast(offsets_df), "virtual_slot"
        )
        return numbered_df.select(assigned_row.alias("row")).select("row.*")

    def write(
        self,
        df: DataFrame,
        path: str,
        size: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Write the output of :meth:`assign` as Parquet to the new directory ``path``.

        The output is partitioned as ``shard=<n>``. Multiple tasks write to a shard, each producing
        a file of whole slots sorted by ``position``, which avoids another shuffle. Empty shards get
        no partition directory.
        """
        assigned_df = self.assign(df, size, version).sortWithinPartitions(
            "shard", "position"
        )
        assigned_df.write.partitionBy("shard").parquet(path)

    def _slotted(self, df: DataFrame, size: Column | None) -> DataFrame:
        size = coalesce(record_size(col("text")) if size is None else size, lit(0))
        slot = pmod(
            xxhash64(coalesce(col("doc_id").cast("long"), size)), lit(self.slots)
        )
        return df.select(
            struct("*").alias("row"),
            size.alias("size"),
            slot.cast("int").alias("virtual_slot"),
        )


def rebalance_slots(
    old_assignments: Sequence[int | None],
    slot_sizes: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Return each slot's new shard, given its previous shard (if any) and its size in bytes.

    Overloaded shards release slots, largest first, as long as they stay at or above the mean.
    Released slots, new slots and slots from removed shards are then assigned to the least loaded
    shard, largest first.
    """
    assignments = [
        shard if shard is not None and shard < num_shards else None
        for shard in old_assignments
    ]
    shard_sizes = [0] * num_shards
    for shard, slot_size in zip(assignments, slot_sizes):
        if shard is not None:
            shard_sizes[shard] += slot_size
    mean_size = sum(slot_sizes) / num_shards
    overloaded = {
        shard
        for shard, total in enumerate(shard_sizes)
        if total > mean_size * (1 + tolerance)
    }
    largest_first = sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot])
    for slot in largest_first:
        if (
            assignments[slot] in overloaded
            and 0 < slot_sizes[slot] <= shard_sizes[assignments[slot]] - mean_size
        ):
            shard_sizes[assignments[slot]] -= slot_sizes[slot]
            assignments[slot] = None
    shard_heap = sorted((total, shard) for shard, total in enumerate(shard_sizes))
    for slot in largest_first:
        if assignments[slot] is None and slot_sizes[slot]:
            total, assignments[slot] = shard_heap[0]
            heapq.heapreplace(shard_heap, (total + slot_sizes[slot], assignments[slot]))
    return [
        slot % num_shards if shard is None else shard
        for slot, shard in enumerate(assignments)
    ]
