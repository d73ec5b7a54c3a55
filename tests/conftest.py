"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from lanewatch.plans.graphs import MAX_EDGES_PER_TASK_SETTING
from lanewatch.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import ALWAYS_SLICE, write_data_dir, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "lanewatch-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Results must not depend on the session time zone, so use an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the data directory with about thirty recorded games."""
    return _recorded_data_dir("sf0.01")


@pytest.fixture(scope="session")
def many_games() -> str:
    """Return the data directory with enough games to evaluate models and estimates."""
    return _recorded_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its directory."""
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def sliced(spark):
    """Force the large-input code path, slicing even keys with few rows."""
    with settings(spark, ALWAYS_SLICE):
        yield


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task edge limit so that only the smallest graphs fit in one task."""
    with settings(spark, {MAX_EDGES_PER_TASK_SETTING: "3"}):
        yield


def _recorded_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
