"""Job discovery. A job is a function in a ``jobs`` module taking a session and a data directory."""

import importlib
import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "views",
    "profiling",
    "maintenance",
    "audit",
    "usage",
    "concepts",
    "health",
    "models",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    return discover_jobs(
        importlib.import_module(f"logloom.{package}.jobs") for package in PACKAGES
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
