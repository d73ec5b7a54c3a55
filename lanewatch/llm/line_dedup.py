"""Line-level deduplication across documents, backed by an incremental index.

The index is a set of immutable runs of ``(line hash, document count)``, each bucketed and sorted by
hash. Each new batch is sort-merge anti-joined against the lines already common in each run, and the
remainder is written as a level-0 run. When a level is full, its runs are compacted into one run on
the next level. Neither step shuffles the stored runs. Everything uses the DataFrame API.

Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. Blank
lines are always kept. A null or empty text is one blank line. Rows with the same id and text count
as one document and get the same result. Rows with a null id are neither counted nor modified.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
    zip_with,
)

from lanewatch.llm import frames
from lanewatch.llm.frames import DOCUMENT_KEY
from lanewatch.session import temporary_settings
from lanewatch.sources.folders import Folder, create_scratch_folder

HASH_COLUMNS = ("high", "low")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUN_NAME_TEMPLATE = "level{}-batches{}to{}-buckets{}-common{}"
# Lets sort-merge joins reuse the sort order of a run's files instead of sorting them again.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexRun(NamedTuple):
    """Metadata for a stored run covering batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    min_docs: int

    @property
    def name(self) -> str:
        """The run's folder name."""
        return _RUN_NAME_TEMPLATE.format(*self)


class LineIndex:
    """Line frequency index at ``path``. A line is common if at least ``min_docs`` documents have it.

    Each level holds fewer than ``fanout`` runs. A new index writes ``buckets`` files per run, by
    default one per shuffle partition. A run becomes visible only once fully written, so a failed
    step can be retried. Assumes a single writer and that each document belongs to one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1, and fanout at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._min_docs, self._fanout = min_docs, fanout
        runs = self.runs()
        if runs and runs[0].min_docs != min_docs:
            raise ValueError(
                f"the index at {path} counts up to {runs[0].min_docs} documents"
            )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = runs[0].buckets if runs else buckets or shuffle_partitions

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Any others were compacted and can be deleted."""
        matches = (
            re.fullmatch(_RUN_NAME_TEMPLATE.format(*[r"(\d+)"] * 5), n)
            for n in self._folder.names()
        )
        stored_runs = [
            IndexRun(*map(int, match.groups())) for match in matches if match
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of :func:`hash_lines` output. Batch ids run 0, 1, ...; replays are ignored."""
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            distinct_doc_lines = lines.select(*HASH_COLUMNS, *DOCUMENT_KEY).distinct()
            counts = distinct_doc_lines.groupBy(*HASH_COLUMNS).agg(
                count("*").alias("n_docs")
            )
            counts = counts.repartition(self._buckets, *HASH_COLUMNS)
            for run in runs:
                common = self._read(run).filter(col("n_docs") >= self._min_docs)
                counts = counts.join(
                    common.hint("merge"), list(HASH_COLUMNS), "left_anti"
                )
            self._write(
                counts, IndexRun(0, batch_id, batch_id, self._buckets, self._min_docs)
            )
        self._compact()

    def common_hashes(self) -> DataFrame:
        """Return the hashes of common lines, counted across all indexed batches."""
        return (
            self._merged(self.runs())
            .filter(col("n_docs") >= self._min_docs)
            .select(*HASH_COLUMNS)
        )

    def lines_to_drop(self, lines: DataFrame) -> DataFrame:
        """Return ``doc_id, variant, dropped``: the sorted positions of each document's common lines."""
        common = frames.salted_join(
            lines, self.common_hashes(), HASH_COLUMNS, "doc_id", "left_semi"
        )
        return common.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set("line")).alias("dropped")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove the currently common lines from ``docs`` without adding ``docs`` to the index.

        With ``min_docs=1``, cleaning each batch before adding it drops lines seen in earlier batches.
        """

        def find_lines_to_drop() -> DataFrame:
            return self.lines_to_drop(frames.store(hash_lines(docs)))

        return _remove_lines(
            docs, frames.store_and_clean_up(self._spark, find_lines_to_drop)
        ).select("row.*")

    def _compact(self) -> None:
        level = 0
        while level <= max(run.level for run in self.runs()):
            runs = [run for run in self.runs() if run.level == level]
            if len(runs) >= self._fanout:
                compacted_run = runs[0]._replace(level=level + 1, last=runs[-1].last)
                self._write(self._merged(runs), compacted_run)
            level += 1

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.range(0).selectExpr(
                "id AS high", "id AS low", "id AS n_docs"
            )
        all_counts = reduce(DataFrame.union, map(self._read, runs))
        return all_counts.groupBy(*HASH_COLUMNS).agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, run: IndexRun) -> None:
        staging_dir = f"_writing-{uuid.uuid4().hex}"
        writer = counts.write.bucketBy(run.buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS)
        with self._table_name() as name, temporary_settings(
            self._spark, {}, _BUCKET_ORDERING_CONF
        ):
            writer.saveAsTable(
                name, format="parquet", path=self._folder.uri(staging_dir)
            )
        self._folder.rename(staging_dir, run.name)

    def _read(self, run: IndexRun) -> DataFrame:
        location = self._folder.uri(run.name).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (high bigint, low bigint, n_docs bigint) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, since bucketing requires the catalog."""
        name = f"lanewatch_line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, variant, line, high, low`` for each non-blank line; ``line`` is 0-based."""
    lines = frames.select_keyed_docs(docs).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content")
    )
    normalised = lines.filter(col("content").rlike(f"[^{_WHITE_SPACE}]")).select(
        *DOCUMENT_KEY,
        "line",
        btrim(_lower_ascii(col("content")), lit(_WHITE_SPACE)).alias("key"),
    )
    return normalised.selectExpr(
        *DOCUMENT_KEY, "line", "xxhash64(key) AS high", "xxhash64(1, key) AS low"
    )


def build_report(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Return ``doc_id, n_lines, n_dropped, text`` after removing common lines.

    A line is common if it occurs in at least ``min_docs`` documents. The corpus is loaded into a
    temporary index in ``batches`` batches; the batch count doesn't affect the result.
    """
    cleaned = _remove_lines(
        frames.select_id_and_text(docs), _find_common_lines(docs, min_docs, batches)
    )
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "row.text")


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4
) -> DataFrame:
    """Remove common lines as in :func:`build_report`, keeping all rows and columns of ``docs``."""
    return _remove_lines(docs, _find_common_lines(docs, min_docs, batches)).select(
        "row.*"
    )


def _find_common_lines(docs: DataFrame, min_docs: int, batches: int) -> DataFrame:
    spark = docs.sparkSession

    def find_lines_to_drop() -> DataFrame:
        batched_lines = hash_lines(docs).withColumn(
            "batch", pmod(xxhash64("doc_id"), lit(batches))
        )
        lines = frames.store(batched_lines, partition_by=["batch"])
        index = LineIndex(
            spark, create_scratch_folder(spark, "line-index").path, min_docs
        )
        for batch_id in range(batches):
            index.add(lines.filter(col("batch") == batch_id), batch_id)
        return index.lines_to_drop(lines)

    return frames.store_and_clean_up(spark, find_lines_to_drop)


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Return ``row, n_lines, n_dropped``, rebuilding the text from slices between dropped lines."""
    with_lines = frames.join_doc_results(docs, lines_to_drop).withColumn(
        "lines", split(coalesce(col("row.text").cast("string"), lit("")), "\n")
    )
    retained_slices = zip_with(
        array_prepend("dropped", -1),
        array_append("dropped", size("lines")),
        lambda prev_idx, next_idx: F.slice(
            "lines", prev_idx + 2, next_idx - prev_idx - 1
        ),
    )
    text = when(isnull("dropped"), col("row.text")).otherwise(
        array_join(flatten(retained_slices), "\n")
    )
    return with_lines.select(
        col("row").withField("text", text).alias("row"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
