"""CLI with a ``sql`` subcommand and one subcommand per job, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import JOBS
from tillhouse.plans.landing import register_lake_tables
from tillhouse.session import get_spark_session
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

# Exit code for a job that completed but failed at least one check.
EXIT_CHECK_FAILED = 3


def day(text: str) -> date:
    """Parse a date given as YYYY-MM-DD or ``today``."""
    return date.today() if text == "today" else date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry given as KEY=VALUE."""
    key, value = text.split("=", 1)
    return key, value


_ARGUMENT_PARSERS = {"int": int, "float": float, "str": str, "date": day}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[3:]


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data lake on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.add_argument("--root", help="the lake; without one, nothing is kept")
        subparser.add_argument(
            "--data-dir", help="the folder of the feeds (default: ROOT/bronze)"
        )
        for parameter in _get_job_parameters(job):
            option = "--" + parameter.name.replace("_", "-")
            type_name = parameter.annotation.removesuffix(" | None")
            if type_name == "bool":
                subparser.add_argument(option, action="store_true")
            else:
                # Reports run from the CLI default to the current date.
                default_value = (
                    "today" if parameter.name == "as_of" else parameter.default
                )
                option_kwargs = {
                    "default": default_value,
                    "help": "default: %(default)s",
                }
                subparser.add_argument(
                    option, type=_ARGUMENT_PARSERS[type_name], **option_kwargs
                )

    subparser = subparsers.add_parser(
        "sql", parents=[common_parser], help="Query the lake's tables by name."
    )
    subparser.add_argument("--root", required=True, help="the lake")
    subparser.add_argument("statement", help="one Spark SQL statement")
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "sql":
        register_lake_tables(Lake(spark, args.root))
        return spark.sql(args.statement)
    job = JOBS[args.command]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    return job(
        spark, args.data_dir or Lake(spark, args.root).bronze, args.root, **job_kwargs
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not (args.root or args.data_dir):
        parser.error("give --root, --data-dir or both")
    spark = get_spark_session(f"tillhouse {args.command}", args.master, dict(args.conf))

    try:
        result = _run_job(spark, args)
    except FileNotFoundError as exc:
        parser.error(str(exc))
    has_check_results = args.command in JOBS and "passed" in result.columns
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.schema(result.schema).parquet(args.output)
    elif has_check_results:
        result = materialize(result).orderBy("check_name")
    result.show(args.show, truncate=60)
    has_failures = has_check_results and not result.filter(~F.col("passed")).isEmpty()
    return EXIT_CHECK_FAILED if has_failures else 0
