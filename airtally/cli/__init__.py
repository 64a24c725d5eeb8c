"""The ``airtally`` CLI, with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.cli.commands import COMMANDS
from airtally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="airtally", description="Extract, load and analyse air-quality readings."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; repeatable",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write a report as Parquet to this new folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="without --output, print this many rows of a report",
    )
    parser.add_argument(
        "--log-file", help="append the log to this file rather than print it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it as Parquet."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("airtally").setLevel(logging.INFO)

    # Job tables must persist after the command exits; tables created by a predefined query should not.
    catalog_conf = {
        "spark.sql.catalogImplementation": (
            "in-memory" if args.command == "query" else "hive"
        )
    }
    result = args.run(build_session(args.master, catalog_conf | dict(args.conf)), args)
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
