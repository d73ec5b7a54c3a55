"""Estimate a DataFrame's input size from file sizes alone, without running a job."""

from pyspark.sql import DataFrame

TASK_INPUT_SETTING = "spark.lanewatch.taskInputBytes"
# About a million feed records.
DEFAULT_TASK_INPUT_BYTES = 16 * 1024 * 1024

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(df: DataFrame) -> int | None:
    """Return the size of the largest table that ``df`` reads, or None if any size is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = max(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )
    return max_bytes if max_bytes < _UNKNOWN_SIZE else None


def task_input_bytes(df: DataFrame) -> int:
    """Return the maximum number of input bytes that a single task should sort."""
    return int(
        df.sparkSession.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT_BYTES))
    )


def repartition_for_tasks(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``tasks`` partitions; a no-op if ``tasks`` is None."""
    return df.repartition(tasks, *keys) if tasks else df
