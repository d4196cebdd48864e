"""Command-line interface. Run `python -m quoteloom <command> --help`, or launch it with `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quoteloom.cli.commands import COMMANDS
from quoteloom.session import session_builder


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        "quoteloom", description="Quote pages to ticks, bars and market analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"quoteloom {args.command}").getOrCreate()
    )
    args.run(spark, args)
