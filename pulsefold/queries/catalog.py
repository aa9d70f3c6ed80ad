"""Discover the built-in queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsefold import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions under `pulsefold.queries` that take `data_dir`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
