"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "triage",
    "call_log",
    "preparation",
    "training",
    "evaluation",
    "prediction",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the queries from every package in `AREAS`, keyed by name."""
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
