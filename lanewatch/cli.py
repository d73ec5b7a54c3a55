"""Command-line interface for running jobs on a data directory or streaming jobs on feeds."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs import discover_jobs
from lanewatch.jobs.replays import ReplayOptions
from lanewatch.session import build_session
from lanewatch.sources.commits import publish
from lanewatch.sources.feeds import open_feed
from lanewatch.streaming.catalog import STREAM_JOBS
from lanewatch.streaming.runner import measure_run, run_job
from lanewatch.streaming.sinks import CONSOLE


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(spark or build_session(master=options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a job over the tables of a data folder"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(command=_run, job=job, set=[])
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--save", metavar="PATH", help="publish the result as a table there"
        )
        job_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        for param in _get_job_parameters(job):
            flag = f"--{param.name.replace('_', '-')}"
            param_type, *_ = get_args(param.annotation) or [param.annotation]
            if param_type is bool:
                job_parser.add_argument(flag, action="store_true")
            else:
                job_parser.add_argument(flag, type=param_type, default=param.default)
        if name in STREAM_JOBS:
            _add_parameters(
                job_parser, ", ".join(STREAM_JOBS[name].parameters) or "none"
            )

    stream_parser = subparsers.add_parser(
        "stream", help="run a live job, and report how fast it was"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument(
        "job", choices=sorted(STREAM_JOBS), metavar="JOB", help="%(choices)s"
    )
    source_help = "kafka://host:port/topic, or the path of a recorded feed"
    stream_parser.add_argument("--hero-feed", help=source_help)
    stream_parser.add_argument("--combat-feed", help=source_help)
    stream_parser.add_argument(
        "--live", action="store_true", help="paths are folders that files land in"
    )
    stream_parser.add_argument(
        "--sink", default=CONSOLE, help="console, a folder or a kafka:// topic"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="reuse it to resume a stopped run"
    )
    stream_parser.add_argument(
        "--quarantine", help="a table for the records that can't be decoded"
    )
    stream_parser.add_argument(
        "--seconds", type=float, help="the time limit; 600 for a measured live run"
    )
    _add_parameters(
        stream_parser,
        "team, player, window, slide, lateness, horizon, forget_after, ...",
    )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, supported_params: str) -> None:
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=lambda assignment: assignment.partition("=")[::2],
        metavar="NAME=VALUE",
        help=f"a parameter of the job ({supported_params}); durations are in seconds",
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    options = [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    if job.__name__ in STREAM_JOBS:
        options += inspect.signature(ReplayOptions).parameters.values()
    return options


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_job_parameters(options.job)
    }
    result_df = options.job(spark, options.data_dir, **job_kwargs, **dict(options.set))
    if options.save:
        result_df = publish(result_df, options.save)
    result_df.show(options.rows, truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job].with_parameters(**dict(options.set))
    sink = job.sink_at(options.sink, as_records=True)
    feed_uris = {name: getattr(options, name) for name in job.feeds}
    feeds = {
        name: open_feed(uri, options.live) for name, uri in feed_uris.items() if uri
    }
    time_limit = None if options.seconds is None else timedelta(seconds=options.seconds)
    run_kwargs = {"quarantine": options.quarantine, "time_limit": time_limit}
    if options.sink != CONSOLE:
        measure_run(spark, job, feeds, sink, options.checkpoint, **run_kwargs).show(
            truncate=False
        )
    else:
        run_job(spark, job, feeds, sink, options.checkpoint, **run_kwargs)
