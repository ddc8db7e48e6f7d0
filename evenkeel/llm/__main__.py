"""Run a text query on a data folder: `python -m evenkeel.llm NAME DATA OUTPUT`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from evenkeel.llm import queries
from evenkeel.session import build_session


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `queries` module, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="evenkeel.llm", description="Run a text query on a data folder."
    )
    parser.add_argument("name", choices=all_queries())
    parser.add_argument(
        "data", help="folder with documents, labels, benchmark and pages as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"evenkeel {args.name}")
    all_queries()[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
