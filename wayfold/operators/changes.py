"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return differing rows with `change_type` 'added', 'changed' or 'removed'. Removed rows keep their old values."""
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        _join_snapshots(old, new, keys)
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *keys, f"{change_type} AS change_type", "coalesce(new, old) AS kept"
        )
        .select(*keys, "change_type", "kept.*")
    )


def count_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `rows_before, rows_after, deleted, inserted, updated`, overall or grouped `by` a subset of the keys."""
    count_exprs = (
        "count(old) AS rows_before",
        "count(new) AS rows_after",
        "count_if(new IS NULL) AS deleted",
        "count_if(old IS NULL) AS inserted",
        "count_if(old != new) AS updated",
    )
    return _join_snapshots(old, new, keys).groupBy(*by).agg(*map(expr, count_exprs))


def _join_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = struct(*(name for name in new.columns if name not in keys))
    return old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
