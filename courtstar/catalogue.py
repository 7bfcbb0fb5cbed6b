"""The ready-made queries over a data folder, by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# The packages that have a ``queries`` module, in the order in which data passes through them.
PACKAGES = (
    *("profiling", "cleaning", "relational", "star", "plans", "quality", "updates"),
    *("reports", "ratings", "identity", "learning"),
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a ``queries`` module defines."""
    return {
        name: query
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Every query. Each takes a session and a data folder, and those that store also a target."""
    modules = (
        importlib.import_module(f"courtstar.{package}.queries") for package in PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
