"""Catalog of the jobs and reports that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "weather",
    "quality",
    "reports",
    "incremental",
    "streaming",
    "models",
)


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name.

    Each function takes a SparkSession and an input directory.
    """
    modules = [
        import_module(f"thermotill.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
