"""CLI command that runs any of the library's queries by name."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Iterable
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from evenkeel.cli.command import ROWS_OPTION, key_value_option, command, option, show
from evenkeel.lake import Lake

_QUERY_PACKAGES = (
    "sales",
    "skew",
    "layout",
    "quality",
    "runs",
    "reliability",
    "catalog",
    "lineage",
    "streaming",
)
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"evenkeel.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@command(
    option(
        "name",
        f"one of: {', '.join(all_queries())}",
        choices=all_queries(),
        metavar="name",
    ),
    option("data", "data folder with the query's input tables"),
    option(
        "--lake",
        "keep what the query writes in this lake instead of a scratch one",
        type=Lake,
    ),
    key_value_option(
        "--set",
        "a parameter of the query, such as as_of=2025-04-01 or goals.target_pct=95",
    ),
    option(
        "--output",
        "write the whole result to this new Parquet folder instead of printing it",
    ),
    ROWS_OPTION,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query against a data directory."""
    query_fn = all_queries()[options.name]
    result_df = query_fn(
        spark, options.data, **_build_query_kwargs(query_fn, options.set, options.lake)
    )
    if options.output:
        result_df.write.mode("errorifexists").parquet(options.output)
    else:
        show(inspect.getdoc(query_fn).splitlines()[0], result_df, options.rows)


def _build_query_kwargs(
    query_fn: Callable[..., DataFrame],
    overrides: Iterable[tuple[str, str]],
    lake: Lake | None,
) -> dict:
    """Build the query's optional arguments, parsing each override as the type of the default it replaces."""
    parameters = inspect.signature(query_fn).parameters.values()
    kwargs = {
        param.name: param.default
        for param in parameters
        if param.default is not inspect.Parameter.empty
    }
    if lake:
        if "lake" not in kwargs:
            raise SystemExit(f"{query_fn.__name__} keeps nothing in a lake")
        kwargs["lake"] = lake
    for key, raw_value in overrides:
        name, _, field = key.partition(".")
        try:
            default = kwargs[name]
            if is_dataclass(default):
                kwargs[name] = replace(
                    default,
                    **{field: _parse_override(raw_value, getattr(default, field))},
                )
            else:
                kwargs[key] = _parse_override(raw_value, kwargs[key])
        except (AttributeError, KeyError, ValueError) as error:
            raise SystemExit(
                f"cannot set {key} to {raw_value!r}; {query_fn.__name__} takes {kwargs}"
            ) from error
    return kwargs


def _parse_override(raw_value: str, default: object) -> object:
    if isinstance(default, tuple):
        return tuple(_parse_override(item, default[0]) for item in raw_value.split(","))
    return _PARSERS[type(default)](raw_value)


COMMANDS = (query,)
