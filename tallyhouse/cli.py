"""Command-line interface: ``tallyhouse list`` and ``tallyhouse run JOB --input FOLDER``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.catalog import JOBS, Jobs
from tallyhouse.plans.runner import RunMismatchError
from tallyhouse.session import build_session
from tallyhouse.sources.tables import SchemaError, publish_table


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Spark jobs over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds the <table>.parquet files or folders",
    )
    run_parser.add_argument(
        "--output",
        help="where to store the result, or the job's tables if it keeps any",
    )
    run_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="""arguments as JSON, like '{"year": 2013}'""",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments, then list the jobs or run the selected one."""
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        _run_job(jobs[args.job], args.input, args.output, args.options).show(
            truncate=40
        )
    except (FileExistsError, RunMismatchError, SchemaError) as error:
        raise SystemExit(f"tallyhouse: {error}") from None


def _run_job(
    job: Callable[..., DataFrame], folder: str, output: str | None, options: dict
) -> DataFrame:
    spark = build_session(f"tallyhouse {job.__name__}")
    if "output" in inspect.signature(job).parameters:
        return job(spark, folder, output=output, **options)
    result = job(spark, folder, **options)
    return publish_table(result, output) if output else result
