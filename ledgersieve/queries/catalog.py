"""Discovery of this package's queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersieve import queries

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the package's functions that take ``(spark, warehouse)``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            param_names = list(inspect.signature(function).parameters)[:2]
            if function.__module__ == module.__name__ and param_names == [
                "spark",
                "warehouse",
            ]:
                registry[name] = function
    return dict(sorted(registry.items()))
