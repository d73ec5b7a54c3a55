"""Build training sequences from raw documents: filter, deduplicate at three levels, and pack.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the document schema, recomputing ``n_chars`` in stages that may modify the text.
The first stage drops null, empty and short texts, and duplicate rows are removed by the third.
A document left with no words is dropped by the stage that emptied it. Empty input produces empty
output. Additional columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from lanewatch.llm import line_dedup, near_dedup, packing, passage_dedup, repetition
from lanewatch.llm.frames import store
from lanewatch.llm.queries import PACKING_VOCABULARY, read_documents
from lanewatch.llm.tokenizing import resolve_vocabulary_path
from lanewatch.sources.folders import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    return repetition.drop_repetitive(docs)


def common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    return _drop_empty_and_recount_chars(line_dedup.drop_common_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of fifty or more words, keeping the first occurrence."""
    return _drop_empty_and_recount_chars(passage_dedup.drop_repeated_passages(docs))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences with power-of-two lengths, up to 2048 tokens."""
    return packing.pack(docs, resolve_vocabulary_path(PACKING_VOCABULARY)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", common_lines),
    ("minhash_near_dedup", near_duplicates),
    ("substring_dedup", repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to shared scratch space and read by the next stage.
    Intermediate output is deleted as soon as the next stage has finished writing.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), stage_folder)
        if previous_folder is not None:
            previous_folder.release()
        previous_folder = stage_folder
    return docs


def _drop_empty_and_recount_chars(docs: DataFrame) -> DataFrame:
    """Drop blank documents and recompute ``n_chars`` if the column exists."""
    docs = docs.filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
