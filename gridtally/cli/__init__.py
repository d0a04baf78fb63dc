"""Command-line interface with one subcommand per job. Paths can be in any form Spark accepts."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridtally.cli.commands import COMMANDS
from gridtally.session import build_session
from gridtally.store.table import IncompleteWriteError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, IncompleteWriteError) as error:
        raise SystemExit(f"gridtally: {error}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gridtally",
        description="Usage accounting for a computing grid.",
        epilog="An argument @FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)
    return parser
