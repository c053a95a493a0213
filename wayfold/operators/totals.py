"""Aggregate counts across DataFrames and over date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def sum_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key across all DataFrames, treating missing columns as 0.

    This replaces outer joins between per-key counts with a single pre-aggregated shuffle.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sums)


def count_daily_active_spans(spans: DataFrame, key: str, last_day: Column) -> DataFrame:
    """Count active spans per key and day through `last_day`, omitting days with none.

    A span starts on `date`. Each remaining column holds an exclusive end date (null if open-ended) and is returned
    as the active count based on that end date. Spans are converted to +1 and -1 deltas, which are summed before
    expanding to daily rows, so the aggregation cost doesn't grow with span length.
    """
    end_cols = [name for name in spans.columns if name not in (key, "date")]

    def build_delta_sql(date_col: str, increments: list[int]) -> str:
        return f"({date_col} AS date, {', '.join(f'{increment} AS {name}' for increment, name in zip(increments, end_cols))})"

    end_deltas = [
        build_delta_sql(end_col, [-1 if name == end_col else 0 for name in end_cols])
        for end_col in end_cols
    ]
    deltas = spans.selectExpr(
        key,
        f"inline(array({build_delta_sql('date', [1] * len(end_cols))}, {', '.join(end_deltas)}))",
    )
    over_clause = f"OVER (PARTITION BY {key} ORDER BY date)"
    running_totals = [f"sum({name}) {over_clause} AS {name}" for name in end_cols]
    return (
        sum_by_key([deltas.filter("date IS NOT NULL")], [key, "date"])
        .selectExpr(
            key, "date", f"lead(date) {over_clause} AS next_step", *running_totals
        )
        .withColumn("last_day", last_day)
        .filter(f"date <= last_day AND {' + '.join(end_cols)} > 0")
        .selectExpr(
            key,
            "explode(sequence(date, least(date_sub(next_step, 1), last_day))) AS date",
            *end_cols,
        )
    )
