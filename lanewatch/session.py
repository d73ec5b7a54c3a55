"""Spark session helpers and default configuration."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs rebuild their plans for every batch. Capturing the Python call site of each
    # column expression would add several JVM calls each time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Feed lines compress to about a dozen bytes each but are costly to process. Spark's minimum input
# split (4 MB) and shuffle partition (1 MB) would leave most cores idle on a modest table.
_SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_temporary_settings_lock = threading.RLock()


def build_session(
    app_name: str = "lanewatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session; ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _SCAN_SETTINGS)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the ``settings`` that are not already set on the session."""
    for name, value in get_unset_settings(spark, settings).items():
        spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply ``settings``, and ``defaults`` where unset.

    Holds a lock for the duration of the block, so keep the block short.
    """
    with _temporary_settings_lock:
        overrides = {**get_unset_settings(spark, defaults or {}), **settings}
        original_values = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run each action in its own thread so their Spark jobs share cores, and return the results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]
