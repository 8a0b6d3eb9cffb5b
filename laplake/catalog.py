"""Catalog of built-in timing queries: every public function that takes ``(spark, source)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "analysis archive datasets ingest models plans quality streaming telemetry".split()
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions keyed by name, in module order."""
    packages = [importlib.import_module(f"laplake.{name}") for name in _PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "source"]
    }
