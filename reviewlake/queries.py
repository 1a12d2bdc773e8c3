"""All ready-made queries. Each is a function of a session and a dataset folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "collection",
    "cleaning",
    "sources",
    "sentiment",
    "warehouse",
    "insights",
    "learning",
    "streaming",
)


def by_name() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"reviewlake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
