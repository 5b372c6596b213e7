"""Command-line interface to list jobs, run a job, or query a warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sectorcast.jobs import WEATHER_PACKAGES, discover_jobs
from sectorcast.session import build_session
from sectorcast.sources.warehouse import Warehouse
from sectorcast.views import register_warehouse


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectorcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")
    run_parser = subparsers.add_parser(
        "run", help="run a job, and show or save its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--target", help="the warehouse folder, for a job that stores tables"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job; the value is read as JSON if it can be",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="run a Spark SQL query over a warehouse's tables"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--target", required=True, help="the warehouse folder")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--output", help="a new folder to save the result to, as Parquet"
        )
    return parser


def _run_job(
    parser: argparse.ArgumentParser, args: argparse.Namespace, packages: Sequence[str]
) -> DataFrame:
    job = discover_jobs(packages).get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    options = dict(args.set, **({"target": args.target} if args.target else {}))
    try:
        inspect.signature(job).bind("spark", args.data, **options)
    except TypeError as exc:
        parser.error(f"{args.job} {exc}")
    return job(build_session(), args.data, **options)


def _run_query(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    register_warehouse(Warehouse(spark, args.target))
    return spark.sql(args.query)


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = WEATHER_PACKAGES
) -> None:
    """Run the command in ``argv`` (default: ``sys.argv``) using the jobs in ``packages``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs(packages).items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sectorcast").setLevel(logging.INFO)
    result_df = (
        _run_job(parser, args, packages) if args.command == "run" else _run_query(args)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
