"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import potsync
from potsync.cli.commands import COMMANDS
from potsync.cli.options import OPTIONS, CommandContext
from potsync.reports import REPORTS
from potsync.session import open_session


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="potsync", description=potsync.__doc__)
    parser.add_argument(
        "--database", help="database in which table names are looked up"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="skip the progress reports"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.action.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in command.options:
            subparser.add_argument(option.split()[-1], **OPTIONS[option])
    _add_queries_epilog(subparsers.choices["report"])
    return parser.parse_args(argv)


def _add_queries_epilog(parser: argparse.ArgumentParser) -> None:
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    entries = (f"  {name}\n      {query.__doc__}" for name, query in REPORTS.items())
    parser.epilog = "\n".join(["queries:", *entries])


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in an existing session."""
    COMMANDS[args.command].action(CommandContext(spark, args))


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("potsync").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    with open_session(f"potsync-{args.command}", args.database) as spark:
        run(spark, args)
