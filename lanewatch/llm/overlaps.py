"""A guaranteed upper bound on each set's overlap with any other set, computed in linear time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from lanewatch.llm.frames import map_blocks
from lanewatch.llm.minhash import SHINGLE_DTYPE
from lanewatch.llm.texts import Ragged

_SHINGLES_PER_RANGE = 2_000_000
# Sentinel owner id for a shingle that occurs in more than one set.
_SHARED = -1


def with_max_overlap(sets: DataFrame) -> DataFrame:
    """Add ``max_overlap``, the number of a set's shingles that also occur in other sets.

    ``sets`` holds materialized rows of ``id, size, shingles``. Shingles are hashes, so their ranges
    are balanced. They are shuffled by range as packed arrays, after map-side deduplication within
    each block of sets.
    """
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_ranges = (
        n_shingles // _SHINGLES_PER_RANGE
        + sets.sparkSession.sparkContext.defaultParallelism
    )

    def split_by_range(block: pa.RecordBatch) -> dict:
        block_sets = Ragged.of_bytes(block["shingles"], SHINGLE_DTYPE)
        shingles, owner_ids = _find_shingle_owners(
            block_sets.values, block["id"].to_numpy().repeat(block_sets.sizes())
        )
        range_ids, starts = np.unique(
            (shingles >> 32) * n_ranges >> 32, return_index=True
        )
        offsets = np.append(starts, len(shingles))
        return {
            "range": range_ids.astype(np.int64),
            "shingles": Ragged(shingles, offsets).to_binary(),
            "holders": Ragged(owner_ids, offsets).to_binary(),
        }

    schema = "range long, shingles binary, holders binary"
    range_chunks = map_blocks(
        sets.select("id", "shingles"), split_by_range, schema, sized_by="shingles"
    )
    counts = range_chunks.groupBy("range").applyInArrow(
        _count_unshared, "id long, unshared long"
    )
    unshared = counts.groupBy("id").agg(F.sum("unshared").alias("unshared"))
    with_unshared = sets.join(unshared, "id", "left")
    return with_unshared.withColumn("max_overlap", col("size") - zeroifnull("unshared"))


def _find_shingle_owners(
    shingles: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, first_idx, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts > 1, _SHARED, owner_ids[first_idx])


def _count_unshared(parts: pa.Table) -> pa.Table:
    _, owner_ids = _find_shingle_owners(
        Ragged.of_bytes(parts["shingles"].combine_chunks(), SHINGLE_DTYPE).values,
        Ragged.of_bytes(parts["holders"].combine_chunks(), "<i8").values,
    )
    ids, counts = np.unique(owner_ids[owner_ids != _SHARED], return_counts=True)
    return pa.table({"id": ids, "unshared": counts})
