"""Tests for the command-line interface."""

import pytest

from lanewatch.cli import main
from lanewatch.jobs import discover_jobs
from lanewatch.operators.decode import RejectedRecordsError
from lanewatch.sources.commits import read_published
from tests.support import assert_results_equal, get_expected_result


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in discover_jobs())


def test_run_shows_and_saves_a_result(spark, odd, tmp_path, capsys):
    main(
        ["run", "throughput_report", odd, "--save", str(tmp_path), "--rows", "2"], spark
    )
    assert "records_per_second" in capsys.readouterr().out
    assert_results_equal(
        read_published(spark, str(tmp_path)),
        get_expected_result(odd, "throughput_report"),
    )


def test_job_kwargs_are_exposed_as_cli_options(spark, odd, tmp_path):
    main(
        ["run", "match_sample", odd, "--fraction", "0.0", "--save", str(tmp_path)],
        spark,
    )
    assert read_published(spark, str(tmp_path)).count() == 1
    with pytest.raises(RejectedRecordsError):
        main(["run", "feed_rejects", odd, "--strict"], spark)


@pytest.mark.parametrize(
    "sink, shown", [("console", "combat_type"), ("folder", "latency_99")]
)
def test_stream_prints_rows_or_metrics_depending_on_sink(
    spark, odd, tmp_path, capsys, sink, shown
):
    options = {
        "--combat-feed": f"{odd}/combat_feed.parquet",
        "--sink": sink if sink == "console" else str(tmp_path / sink),
        "--checkpoint": str(tmp_path / "checkpoint"),
    }
    main(
        ["stream", "damage_events_stream", *(f"{k}={v}" for k, v in options.items())],
        spark,
    )
    assert shown in capsys.readouterr().out
