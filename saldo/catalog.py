"""Discovery of built-in queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "marts",
    "feeds",
    "reports",
    "controls",
    "flows",
    "estimates",
    "learning",
    "worksheets",
)


def discover_queries(module_name: str) -> dict[str, Query]:
    members = inspect.getmembers(
        importlib.import_module(module_name), inspect.isfunction
    )
    return {
        name: function
        for name, function in members
        if function.__module__ == module_name and not name.startswith("_")
    }


def get_registered_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a folder of Parquet extracts."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(f"saldo.{package}.queries").items()
    }
