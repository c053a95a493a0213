"""Helpers that influence query optimization without changing results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer can't inline it into downstream filters."""
    return explode(array(expr))
