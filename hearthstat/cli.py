"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from hearthstat.plans.catalog import JOBS, Job, get_job_summary
from hearthstat.session import build_session
from hearthstat.sources.tables import TableError

_ARG_CONVERTERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, then write its result as Parquet or show its first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(key) for key in ("job", "output", "show")
    )
    spark = SparkSession.getActiveSession() or build_session(f"hearthstat {job_name}")
    try:
        result_df = jobs[job_name](spark, **options)
    except TableError as error:
        raise SystemExit(f"hearthstat: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthstat", description="Housing statistics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--output", help="store the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise show this many rows"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        # Keyword-only parameters take Python objects, which cannot be passed as CLI options.
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        converter = _ARG_CONVERTERS.get(parameter.annotation, str)
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
