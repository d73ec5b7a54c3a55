"""Folder operations on Hadoop-compatible file systems, and scratch space shared by the cluster."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


class Folder:
    """Wrapper for Hadoop FileSystem operations that DataFrame readers and writers don't expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme and host."""
        return self._fs.makeQualified(self._root).toUri().getPath()

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including scheme and host."""
        return self._fs.makeQualified(self._hadoop_path(self / name)).toString()

    def is_local(self) -> bool:
        """Return whether the folder is accessed through the local file system."""
        return self._fs.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._root)

    def contains(self, name: str) -> bool:
        """Return whether an entry called ``name`` exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; the target must not already exist."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def set_modified(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time. This is a no-op on some file systems."""
        self._fs.setTimes(self._hadoop_path(self / name), epoch_ms, -1)

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(
            self._hadoop_path(self / name)
        ).getModificationTime()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._fs.create(self._hadoop_path(self / name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._hadoop_path(self / name))) as stream:
            return stream.readAllBytes().decode()


class ManagedFolder(Folder):
    """A uniquely named folder that this instance owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._parent = Folder(spark, parent)
        super().__init__(spark, self._parent / f"{prefix}-{uuid.uuid4().hex}")

    def publish_as(self, name: str) -> None:
        """Rename the folder to ``name``, which must not already exist."""
        self._parent.rename(self._root.getName(), name)
        super().__init__(self._spark, self._parent / name)

    def release(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a temporary folder that all executors can access.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = ManagedFolder(spark, _shared_root(spark), f"lanewatch-{label}")
    folder.create()
    folder._fs.deleteOnExit(folder._root)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Required for long-running jobs."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.release()


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark, label)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
