"""Command-line interface for running a corpus job over the documents in a data directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from lanewatch.llm import queries
from lanewatch.session import build_session
from lanewatch.sources.commits import publish

JOBS = (
    queries.repetition_rules,
    queries.common_line_removal,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.toxicity_scores,
    queries.document_fingerprints,
    queries.byte_level_round_trip,
    queries.packed_sequences,
    queries.balanced_shards,
    queries.token_archive,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    result = args.job(
        spark or build_session(master=args.master), args.data_dir, **job_kwargs
    )
    if args.save:
        result = publish(result, args.save)
    result.show(args.rows, truncate=64)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewatch.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the table documents"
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
            job_parser.add_argument(flag, type=param_type, default=param.default)
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]
