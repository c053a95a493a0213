"""Report registry: discovers public functions taking `(spark, folder)` in the plans and streaming packages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wayfold import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


@cache
def reports() -> dict[str, Report]:
    """Return all reports keyed by name, in module order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_report(function)
    }


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _is_report(function: Callable) -> bool:
    param_names = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and param_names[:2] == [
        "spark",
        "folder",
    ]
