"""Helpers for declaring CLI subcommands alongside their handler functions."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenkeel.lake import Lake

Action = Callable[[SparkSession, argparse.Namespace], None]
Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Action
    options: tuple[Option, ...]

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        """Register the command with the argument parser."""
        summary = self.run.__doc__
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"), help=summary, description=summary
        )
        parser.set_defaults(run=self.run)
        for name, kwargs in self.options:
            parser.add_argument(name, **kwargs)


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that turns a function into a command with the given options."""
    return lambda handler: Command(handler, options)


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Build an `add_argument` spec. A default is shown in the help text and sets the type unless one is given."""
    default = kwargs.get("default")
    if default is not None:
        description += " (default: %(default)s)"
        kwargs.setdefault("type", type(default))
    return name, {"help": description, **kwargs}


def key_value_option(name: str, description: str) -> Option:
    """Build a repeatable `KEY=VALUE` option that is parsed into a list of pairs."""
    return name, {
        "help": description,
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "KEY=VALUE",
    }


def show(title: str, df: DataFrame, max_rows: int) -> None:
    """Print a title followed by up to `max_rows` rows of `df`."""
    print(title)
    df.show(max_rows, truncate=False)


def show_all(title: str, df: DataFrame) -> None:
    """Print a title, every row of `df` and the row count, fetching one partition at a time."""
    print(title, f"|{'|'.join(df.columns)}|", sep="\n")
    row_count = 0
    for row_count, row in enumerate(df.toLocalIterator(), start=1):
        print(f"|{'|'.join('NULL' if value is None else str(value) for value in row)}|")
    print(f"{row_count:,} in all\n")


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


LAKE_OPTION = option("lake", "root folder of the lake", type=Lake)
ROWS_OPTION = option("--rows", "most rows to print", default=100)
