"""Jobs that run the corpus operators on the ``documents`` table in a data directory.

Each job applies one operator to the full table. Most reduce texts and token ids to checksums, so
results are cheap to store and to compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from lanewatch.llm import (
    line_dedup,
    merkle,
    near_dedup,
    packing,
    passage_dedup,
    prefix_bpe,
    repetition,
    sharding,
    token_files,
    toxicity,
)
from lanewatch.llm.frames import select_id_and_text, store
from lanewatch.llm.tokenizing import resolve_vocabulary_path
from lanewatch.sources.folders import resolve_output_folder
from lanewatch.sources.tables import table_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
BYTE_LEVEL_RANKS = "byte_bpe_multi_50k.tiktoken"
ARCHIVE_VOCABULARY = "word_bpe_49k.json"

# DuckDB SQL equivalent of common_line_removal.
COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality thresholds."""
    return repetition.report(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and hash each remaining text."""
    cleaned = line_dedup.build_report(read_documents(spark, data_dir))
    text_hash = sha2(coalesce("text", lit("")), 256)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", text_hash.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_dedup.groups(
        read_documents(spark, data_dir), near_dedup.LshForestConfig(shingle_words=2)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of fifty or more words, keeping the first occurrence."""
    return passage_dedup.report(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the ``labels`` table and score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.train_from_doc_labels(docs, labels.filter(~is_held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "expected_toxic_tokens",
        "spans",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree, which is used to locate edits in later versions."""
    return merkle.compute_fingerprints(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split all documents into sequences with power-of-two lengths of up to 2048 tokens."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = packing.decompose(read_documents(spark, data_dir), vocabulary_path)
    return packing.bucket(chunks.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def byte_level_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and hash the ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path(BYTE_LEVEL_RANKS, tokenizer_dir)
    return prefix_bpe.encode(
        read_documents(spark, data_dir), ranks_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, and save the slot map to ``output``.

    ``slot`` is the document's position within its shard. Assignment is size-based, so ``law`` is
    ``bytes``. ``grown_shard`` is null because the assignment after adding a shard can't be derived
    from the id.
    """
    records = store(
        select_id_and_text(read_documents(spark, data_dir)).select(
            "doc_id",
            sharding.record_size(col("text")).alias("size"),
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
        )
    )
    slot_map = sharding.SlotMap(
        spark, resolve_output_folder(spark, output, "slot-map").path
    )
    version = slot_map.rebalance(records, shards, col("size"))
    return slot_map.assign(records, col("size"), version).selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def token_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ``output`` as compressed token ids, and read them back."""
    path = resolve_output_folder(spark, output, "tokens").path
    vocabulary_path = resolve_vocabulary_path(ARCHIVE_VOCABULARY, tokenizer_dir)
    token_files.write_tokens(read_documents(spark, data_dir), vocabulary_path, path)
    return token_files.read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
