"""Ready-to-run jobs. Each is a function ``(spark, data_dir, **options) -> DataFrame``.

``data_dir`` contains the input tables listed in ``sources.tables``. Jobs that write data accept an
``output`` path, which defaults to scratch space kept for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewatch.jobs import combat, feeds, heroes, manuals, matches, replays, runs, teams

JOB_MODULES = (feeds, heroes, teams, combat, matches, runs, manuals, replays)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
