"""Registry of queries and jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowmark.restaurant import (
    alignment,
    conversions,
    encodings,
    feeds,
    gaps,
    groups,
    inspection,
    jobs,
    labels,
    loyalty,
    merges,
    reports,
    reshaping,
    selections,
    streams,
    time_series,
)

_MODULES = [
    selections,
    inspection,
    gaps,
    conversions,
    labels,
    alignment,
    merges,
    encodings,
    groups,
    time_series,
    reshaping,
    reports,
    loyalty,
    jobs,
    feeds,
    streams,
]


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions that build a DataFrame from a folder of raw tables."""
    return _find_functions(["spark", "folder"])


def get_write_jobs() -> dict[str, Callable[[SparkSession, str, str], DataFrame]]:
    """Return the functions that write their own tables to an output path."""
    return _find_functions(["spark", "folder", "output"])


def get_description(function: Callable) -> str:
    """Return the first paragraph of a function's docstring as a single line."""
    return " ".join(inspect.getdoc(function).split("\n\n")[0].split())


def _find_functions(expected_params: list[str]) -> dict[str, Callable]:
    """Find public functions that return a DataFrame and require exactly ``expected_params``."""
    functions = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                signature = inspect.signature(function)
                required = [
                    p.name
                    for p in signature.parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == expected_params
                    and signature.return_annotation is DataFrame
                ):
                    functions[name] = function
    return functions
