"""Read a folder tree of XML files into a DataFrame.

Spark's file sources list all files on one machine, and skip empty files and names that start with
a dot or an underscore. To avoid this, the executors list and read the tree through Arrow's file
systems, which support a path mounted on every executor, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewatch.plans.reuse import materialize
from lanewatch.sources.folders import Folder

_FILES_PER_TASK = 10_000
_BATCH_BYTES = 16 * 1024**2


def read_xml_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root``, regardless of name, as ``doc_id, file_path, xml_text``.

    ``xml_text`` is binary, so that each file's own encoding declaration applies. ``doc_id`` is a
    hash of the path relative to ``root``.
    """
    folder = Folder(spark, root)
    uri = None if folder.is_local() else folder.uri(".")
    path = folder.absolute_path()
    cores = spark.sparkContext.defaultParallelism

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(uri, path)
        for batch in batches:
            for parent in batch["file_path"].to_pylist():
                entries = fs.get_file_info(FileSelector(f"{base_path}/{parent}"))
                if entries := [
                    e for e in entries if e.type in (FileType.File, FileType.Directory)
                ]:
                    paths = [
                        f"{parent}/{entry.base_name}".lstrip("/") for entry in entries
                    ]
                    is_file = [entry.is_file for entry in entries]
                    yield pa.record_batch({"file_path": paths, "is_file": is_file})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(uri, path)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for count, name in enumerate(batch["file_path"].to_pylist(), 1):
                with fs.open_input_stream(
                    f"{base_path}/{name}", compression=None
                ) as stream:
                    buffer.append({"file_path": name, "xml_text": stream.read()})
                buffered_bytes += len(buffer[-1]["xml_text"])
                if buffered_bytes >= _BATCH_BYTES or count == len(batch):
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0

    level_dfs = []
    folders_df = spark.range(1).select(lit("").alias("file_path"))
    while num_folders := folders_df.count():
        partitioned_df = folders_df.repartition(min(num_folders, cores), "file_path")
        entries_df = partitioned_df.mapInArrow(
            list_folders, "file_path string, is_file boolean"
        )
        level_dfs.append(materialize(entries_df))
        folders_df = level_dfs[-1].filter("NOT is_file")
    files_df = reduce(DataFrame.union, level_dfs).filter("is_file")
    return (
        files_df.repartition(
            max(cores, files_df.count() // _FILES_PER_TASK), "file_path"
        )
        .mapInArrow(read_files, "file_path string, xml_text binary")
        .selectExpr("xxhash64(file_path) AS doc_id", "*")
    )


def _resolve_filesystem(uri: str | None, local_path: str) -> tuple[FileSystem, str]:
    if uri is None:
        return LocalFileSystem(), local_path
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
