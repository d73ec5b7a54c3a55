"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

The directory contains three tables, stored as Parquet so Spark can commit them to any file system:

- ``frequencies``: the frequency table shared by all blocks, built from corpus-wide token counts.
- ``frames``: one file per ``doc_id`` range. Each row holds a few megabytes of whole documents:
  their ids, their lengths, and their tokens as a :mod:`lanewatch.llm.rans` stream.
- ``index``: the starting token offset of each file. It is written last as a completion marker.

A null or empty text is encoded as just the end id, and a very long text becomes a multi-block
frame. Every row is written. Null ids sort first, and duplicate ids are ordered by text hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from lanewatch.llm import rans
from lanewatch.llm.frames import select_id_and_text, map_blocks, cache_per_worker, store
from lanewatch.llm.texts import Ragged, iter_blocks, sizes_to_offsets
from lanewatch.llm.tokenizing import TOKEN_BLOCK_BYTES, broadcast_tokenizer
from lanewatch.sources.folders import scratch_scope

_FREQUENCY_SCHEMA = "id long, frequency long"
_FRAME_SCHEMA = "file int, start_in_file long, doc_ids array<long>, lengths array<long>, stream binary"
_INDEX_SCHEMA = "file int, file_start long"
# Frames are large and benefit little from general-purpose compression codecs.
# Small row groups let multiple tasks read a file in parallel.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs_df: DataFrame, tokenizer_path: str, path: str, end_id: int = 1
) -> None:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``path``.

    Tokenization is the most expensive step, so it runs once and the uncompressed ids are staged in
    scratch space for counting.
    """
    spark = docs_df.sparkSession
    with scratch_scope():
        raw_frames_df = store(
            _tokenize_to_frames(docs_df, tokenizer_path, end_id), options=_FRAME_OPTIONS
        )
        frequencies = rans.scale_counts(_count_ids(raw_frames_df))
        frequency_table = pa.table(
            {"id": np.arange(len(frequencies)), "frequency": frequencies}
        )
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{path}/frequencies"
        )
        _compress_frames(raw_frames_df, frequencies).write.options(
            **_FRAME_OPTIONS
        ).parquet(f"{path}/frames")
    _build_index(
        spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")
    ).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document at ``path``, without a shuffle.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. Every block's checksum is verified.
    """
    get_table = _load_frequency_table(spark, path)

    def decode_documents(frame: pa.RecordBatch) -> dict:
        ids = Ragged(
            rans.decode(frame["stream"][0].as_py(), get_table()),
            sizes_to_offsets(frame["lengths"].flatten().to_numpy()),
        )
        if ids.offsets[-1] != len(ids.values):
            raise ValueError(
                "the lengths of a frame's documents don't add up to its ids"
            )
        return {
            "doc_id": frame["doc_ids"].flatten(),
            "start": frame["start"][0].as_py() + ids.offsets[:-1],
            "n_tokens": ids.sizes(),
            "ids": ids.to_binary(),
        }

    frames_df = _read_frames_with_offsets(spark, path, _read_index(spark, path))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_blocks(
        frames_df, decode_documents, schema, sized_by="stream", max_bytes=1
    )


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token range ``[start, end)`` as one ``start, ids`` row per overlapping frame.

    This lets a training run resume from a token offset. The index prunes files and the checkpoints
    prune blocks, so nothing else is decoded. Offsets outside the corpus produce no rows.
    """
    get_table = _load_frequency_table(spark, path)
    index_df = _read_index(spark, path)
    first_file, last_file = index_df.select(
        F.max(when(col("file_start") <= start, col("file"))),
        F.max(when(col("file_start") < end, col("file"))),
    ).first()

    def decode_slice(frame: pa.RecordBatch) -> dict:
        frame_start = frame["start"][0].as_py()
        ids = rans.decode(
            frame["stream"][0].as_py(),
            get_table(),
            max(start - frame_start, 0),
            end - frame_start,
        )
        return {"start": [max(start, frame_start)], "ids": [ids.tobytes()]}

    overlapping_df = _read_frames_with_offsets(spark, path, index_df).filter(
        col("file").between(first_file or 0, last_file or 0)
        & (greatest("start", lit(start)) < least(_frame_end("start"), lit(end)))
    )
    return map_blocks(
        overlapping_df,
        decode_slice,
        "start long, ids binary",
        sized_by="stream",
        max_bytes=1,
    )


def _load_frequency_table(
    spark: SparkSession, path: str
) -> Callable[[], rans.FrequencyTable]:
    arrow_table = (
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    frequencies = arrow_table.sort_by("id")["frequency"].to_numpy()
    return cache_per_worker(spark, lambda: rans.FrequencyTable(frequencies))


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_frames_with_offsets(
    spark: SparkSession, path: str, index: DataFrame
) -> DataFrame:
    # Safe to broadcast: the index has at most one row per shuffle partition of the writer.
    frames_df = (
        spark.read.schema(_FRAME_SCHEMA)
        .parquet(f"{path}/frames")
        .join(broadcast(index), "file")
    )
    return frames_df.withColumn("start", col("file_start") + col("start_in_file"))


def _frame_end(start: str) -> Column:
    return aggregate("lengths", col(start), lambda total, length: total + length)


def _tokenize_to_frames(
    docs_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Build frames whose ``stream`` holds uncompressed ids in the smallest dtype that fits."""
    get_tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for block in iter_blocks(batches, max_bytes=TOKEN_BLOCK_BYTES):
            ids = get_tokenizer().encode(block["text"], end_id)
            downcast_ids = ids.values.astype(
                f"<u{np.min_scalar_type(ids.values.max()).itemsize}"
            )
            yield pa.record_batch(
                {
                    "file": block["file"][:1],
                    "start_in_file": [token_offset],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "lengths": [ids.sizes()],
                    "stream": [downcast_ids.tobytes()],
                }
            )
            token_offset += len(downcast_ids)

    sort_keys = col("doc_id"), F.hash("text")
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_df.withColumn("file", spark_partition_id()).mapInArrow(
        tokenize_partition, _FRAME_SCHEMA
    )


def _unpack_raw_ids(frame: pa.RecordBatch) -> np.ndarray:
    data = frame["stream"][0].as_buffer()
    return np.frombuffer(
        data, f"<u{data.size // frame['lengths'].flatten().sum().as_py()}"
    )


def _count_ids(raw_frames_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Partial and final counts have at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for frame in iter_blocks(batches, "stream", max_bytes=1):
            frame_counts = np.bincount(_unpack_raw_ids(frame), minlength=len(counts))
            counts = frame_counts + np.pad(counts, (0, len(frame_counts) - len(counts)))
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = raw_frames_df.select("lengths", "stream").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), minlength=1)


def _compress_frames(raw_frames_df: DataFrame, frequencies: np.ndarray) -> DataFrame:
    get_table = cache_per_worker(
        raw_frames_df.sparkSession, lambda: rans.FrequencyTable(frequencies)
    )

    def compress_frame(frame: pa.RecordBatch) -> dict:
        columns = dict(zip(frame.column_names, frame.columns))
        return columns | {"stream": [rans.encode(_unpack_raw_ids(frame), get_table())]}

    return map_blocks(
        raw_frames_df, compress_frame, _FRAME_SCHEMA, sized_by="stream", max_bytes=1
    )


def _build_index(frames_df: DataFrame) -> DataFrame:
    file_counts_df = frames_df.groupBy("file").agg(
        F.max(_frame_end("start_in_file")).alias("n_tokens")
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("file"))
    return file_counts_df.select(
        "file", (running_total - col("n_tokens")).alias("file_start")
    )
