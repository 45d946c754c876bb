"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lossloom import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public ``(spark, sf_dir, ...)`` functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "sf_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
