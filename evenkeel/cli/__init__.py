"""Command-line interface with one subcommand per job, plus `query` to run any named query."""

import argparse
import logging
from collections.abc import Sequence

from evenkeel.cli import diagnostics, jobs, named_queries
from evenkeel.cli.command import key_value_option
from evenkeel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(
        f"evenkeel {options.command}", options.master, dict(options.conf)
    )
    options.run(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenkeel", description="Skew-safe sales rollups and platform checks."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, else all local cores",
    )
    name, kwargs = key_value_option("--conf", "a Spark setting")
    parser.add_argument(name, **kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*jobs.COMMANDS, *diagnostics.COMMANDS, *named_queries.COMMANDS):
        command.add_to(subparsers)
    return parser
