"""Query registry. A query is a function that takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "parsing",
    "matching",
    "reports",
    "controls",
    "recovery",
    "learning",
    "jobs",
    "streaming",
)


def discover_queries(
    packages: Iterable[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name in definition order."""
    modules = [import_module(f"tallymark.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
