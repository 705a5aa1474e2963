"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termweave import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all public functions in this package's modules that are annotated to return a DataFrame."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_in_module = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_in_module
                and function.__annotations__.get("return") == "DataFrame"
            ):
                registry[name] = function
    return registry
