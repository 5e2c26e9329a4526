"""Discovery of telemetry queries: functions taking ``(spark, data_dir)`` in ``queries`` modules."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("gaugeflow.messages", "gaugeflow.plans", "gaugeflow.streaming")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in package order."""
    queries = {}
    for module_name in _iter_query_modules():
        members = vars(importlib.import_module(module_name)).items()
        queries.update(
            {name: obj for name, obj in members if _is_query(obj, module_name)}
        )
    return queries


def _iter_query_modules() -> Iterator[str]:
    for package in map(importlib.import_module, PACKAGES):
        modules = pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        yield from (
            module.name for module in modules if module.name.endswith(".queries")
        )


def _is_query(obj: object, module_name: str) -> bool:
    is_module_function = inspect.isfunction(obj) and obj.__module__ == module_name
    return is_module_function and list(inspect.signature(obj).parameters) == [
        "spark",
        "data_dir",
    ]
