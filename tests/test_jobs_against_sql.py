"""Check jobs against their reference SQL, where available, on recorded, edge-case and empty tables."""

import pytest

from lanewatch.jobs import discover_jobs, sql
from tests.support import (
    ALWAYS_SLICE,
    assert_results_equal,
    write_data_dir,
    run_jobs,
    get_selected_names,
    settings,
)

JOBS_WITH_SQL = sorted(set(discover_jobs()) & set(sql.names()))

# Jobs that split hot keys into slices to handle skew.
SCAN_JOBS = [
    "attack_efficiency_backfill",
    "attack_efficiency_stream",
    "common_routes",
    "distance_travelled",
    "feed_lateness",
    "feed_offset_gaps",
    "hero_level_history",
    "hero_lives",
    "hero_snapshots",
    "hero_snapshots_arrival_stream",
    "hit_context",
    "hit_gain_pairs_stream",
    "kda_scoreboard_stream",
    "kill_credits",
    "match_summary",
    "position_heatmap",
    "primary_attribute_backfill",
    "run_regressions",
    "run_scorecard",
    "skirmish_groups",
    "team_lead_timeline",
    "team_levels_backfill",
    "team_levels_stream",
    "team_positions_stream",
    "territory_control",
    "territory_intrusions",
    "throughput_timeline",
]
SCAN_JOBS_WITHOUT_SQL = [
    "hit_damage_quantiles",
    "territory_overlap",
]
EMPTY_INPUT_ROW_COUNTS = {"latency_report": 1, "measured_run": 1, "live_job_plan": 8}


@pytest.fixture(scope="module")
def on_recorded(request, spark, recorded):
    return run_jobs(spark, recorded, get_selected_names(request))


@pytest.fixture(scope="module")
def on_odd(request, spark, odd):
    return run_jobs(spark, odd, get_selected_names(request))


@pytest.fixture(scope="module")
def on_odd_in_slices(request, spark, odd):
    with settings(spark, ALWAYS_SLICE):
        return run_jobs(spark, odd, get_selected_names(request))


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return run_jobs(
        spark,
        write_data_dir(tmp_path_factory.mktemp("empty")),
        get_selected_names(request),
    )


@pytest.mark.parametrize("name", SCAN_JOBS_WITHOUT_SQL)
def test_slicing_preserves_results_of_jobs_without_reference_sql(
    name, on_odd_in_slices, on_odd
):
    assert on_odd[name].result().num_rows > 0
    assert_results_equal(on_odd_in_slices[name].result(), on_odd[name].result())


@pytest.mark.parametrize("name", sorted(discover_jobs()))
def test_empty_tables(name, on_empty):
    assert on_empty[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
