"""Build training sequences by power-of-two decomposition.

A document's token ids are split into chunks by the binary decomposition of the token count, longest
first, and chunks of equal length form a bucket. Each chunk is its own sequence, so no sequence
spans documents or needs padding (Pouransari et al., "Dataset Decomposition", 2024).

A null or empty text yields one sequence containing only the end token. A long text yields as many
maximum-length sequences as fit. Every row is packed, including rows with a null or duplicate id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, col, lit, pmod, row_number, xxhash64

from lanewatch.llm.frames import select_id_and_text, map_blocks
from lanewatch.llm.texts import Ragged, sizes_to_offsets
from lanewatch.llm.tokenizing import TOKEN_BLOCK_BYTES, broadcast_tokenizer

# Lengths are powers of two below 2 ** 32.
_MAX_BUCKETS = 32


def pack(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Split documents with :func:`decompose` and assign sequence ids with :func:`bucket`."""
    return bucket(decompose(docs, tokenizer_path, max_length, eos_id))


def decompose(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Return ``doc_id, start, length, doc_tokens, ids`` for each chunk, without a shuffle.

    ``start`` is the chunk's token offset in the document, and ``doc_tokens`` is the document's token
    count including ``eos_id``. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(block: pa.RecordBatch) -> dict:
        token_ids = get_tokenizer().encode(block["text"], eos_id)
        doc_idx, lengths = _power_of_two_lengths(token_ids.sizes(), max_length)
        offsets = sizes_to_offsets(lengths)
        return {
            "doc_id": block["doc_id"].take(doc_idx),
            "start": offsets[:-1] - token_ids.offsets[doc_idx],
            "length": lengths,
            "doc_tokens": token_ids.sizes()[doc_idx],
            "ids": Ragged(token_ids.values, offsets).to_binary(),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_blocks(
        select_id_and_text(docs),
        tokenize_and_chunk,
        schema,
        max_bytes=TOKEN_BLOCK_BYTES,
    )


def bucket(chunks: DataFrame, n_shards: int = 1 << 18) -> DataFrame:
    """Bucket chunks by ``length`` and add ``bucket, sequence_id, offset``.

    ``bucket`` is log2 of the length, and ``offset`` is 0 because each chunk fills its sequence.
    Each bucket is hashed into ``n_shards`` shards to spread it over the cluster and mix its
    documents. Sequence ids are unique and independent of partitioning, but not consecutive.
    """
    shard = pmod(xxhash64("doc_id", "start", "doc_tokens"), lit(n_shards))
    window = Window.partitionBy("length", shard).orderBy(
        "doc_id", "start", "doc_tokens"
    )
    id_in_bucket = (row_number().over(window).cast("long") - 1) * n_shards + shard
    exponent = bit_count(col("length") - 1)
    return chunks.withColumns(
        {
            "bucket": exponent,
            "sequence_id": id_in_bucket * _MAX_BUCKETS + exponent,
            "offset": lit(0).cast("long"),
        }
    )


def _power_of_two_lengths(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in token order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // lengths
    counts[:, 1:] %= 2
    doc_idx, length_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[length_idx]
