"""DataFrame helpers for the corpus operators: Arrow block mapping, materialization and salting."""

import pickle
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewatch.llm.texts import BLOCK_BYTES, iter_blocks
from lanewatch.session import temporary_settings
from lanewatch.sources.folders import Folder, create_scratch_folder, scratch_scope

Built = TypeVar("Built")

# Identifies a document: its id, plus a text hash in case different texts share an id.
DOCUMENT_KEY = ("doc_id", "variant")
# Number of salt buckets that the rows of one key are spread across.
NUM_SALTS = 4096

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Intermediate tables grow with the corpus, and Spark estimates their size from compressed files,
# which can be 20x smaller than in memory. Only broadcast tables of bounded size, via a hint.
_NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE splits a skewed partition if both sides of a join read directly from their shuffles, as
# materialized tables do. Other joins on skewed keys need salted_join.
_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def with_variant(docs: DataFrame) -> DataFrame:
    """Return the :data:`DOCUMENT_KEY` columns and ``text``."""
    return select_id_and_text(docs).withColumn("variant", F.hash("text"))


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Apply :func:`with_variant` and drop rows with a null ``doc_id``."""
    return with_variant(docs).where("doc_id IS NOT NULL")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results`` on :data:`DOCUMENT_KEY`.

    The caller's columns are nested in a ``row`` struct to avoid name collisions. ``results`` grows
    with the corpus, so it is never broadcast.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        F.hash(col("text").cast("string")).alias("variant"),
    )
    return keyed_docs.join(results.hint("merge"), list(DOCUMENT_KEY), "left")


def map_blocks(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each Arrow block; it must return the columns of ``schema`` by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches):
        for block in iter_blocks(batches, sized_by, max_bytes):
            yield pa.RecordBatch.from_pydict(transform(block), arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with its closure, which must have a fixed size (e.g. a vocabulary).
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create


def store(
    rows: DataFrame,
    folder: Folder | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize ``rows`` in shared scratch space to truncate lineage and free shuffle files."""
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark, "step")) / "table"
    with temporary_settings(
        spark, _NO_AUTO_BROADCAST_CONF | _SKEW_JOIN_CONF, _SHUFFLE_CLEANUP_CONF
    ):
        rows.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` with :func:`store` and delete its intermediate tables."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        return store(build(), folder)


def salt(*columns: str) -> Column:
    """Hash ``columns`` to one of :data:`NUM_SALTS` values, deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a ``lookup`` with unique ``keys``.

    Rows are salted by the ``salt_by`` column. Each lookup row is replicated only for the salts that
    occur with its key, which avoids needless copies for rare keys.
    """
    salted = rows.withColumn("_salt", salt(salt_by))
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def flag_duplicates(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``has_earlier`` and ``has_later``: whether rows with the same ``key`` precede or follow.

    Rows are first compared within their salt bucket, then only the first row of each bucket is
    compared across buckets. Rows are deduplicated on ``key`` and ``order_by``. ``has_later`` is
    exact for the first row of a key, but may be a false negative for other rows.
    """
    window = Window.partitionBy(key, "_salt").orderBy(*order_by)

    def update_flags(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "has_earlier": col("has_earlier") | lag(key).over(window).isNotNull(),
                "has_later": col("has_later") | lead(key).over(window).isNotNull(),
            }
        )

    is_new = reduce(
        or_, (~lag(name).over(window).eqNullSafe(col(name)) for name in order_by)
    )
    salted = (
        rows.withColumn("_salt", salt(*order_by))
        .withColumn("_is_new", is_new)
        .where("_is_new")
    )
    initial_flags = {"has_earlier": lit(False), "has_later": lit(False)}
    flagged_per_salt = update_flags(salted.withColumns(initial_flags))
    regrouped = flagged_per_salt.withColumn("_salt", expr("if(has_earlier, _salt, -1)"))
    return update_flags(regrouped).drop("_salt", "_is_new")
