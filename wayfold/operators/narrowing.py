"""Filtering a large history table by a batch's keys without shuffling the whole table.

A plain semi join shuffles both sides once there are too many keys to broadcast, which would make every incremental
update as expensive as a full rebuild. A bitmap of key hashes (a single-hash Bloom filter) has a fixed size regardless
of the key count. It discards most rows map-side, and only the remainder reach the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr, lit

from wayfold.limits import Limit

_MAX_RANGES = 32


def filter_by_keys(
    df: DataFrame, keys: DataFrame, sorted_by: str | None = None
) -> DataFrame:
    """Return the rows that match one of the distinct `keys`, using a null-safe semi join on all key columns.

    `keys` is evaluated several times, so it should be materialized or cheap. If the source files are `sorted_by` a date
    or integer key column, range predicates are also pushed down so that Parquet can skip row groups and pages.
    """
    lookup_keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
    join_condition = expr(
        " AND ".join(f"{name} <=> wanted_{name}" for name in keys.columns)
    )
    max_broadcast = Limit.BROADCAST_KEYS.of(df)
    collected_keys = lookup_keys.limit(max_broadcast + 1).toArrow()
    can_broadcast = len(collected_keys) <= max_broadcast
    if sorted_by in keys.columns:
        name = f"wanted_{sorted_by}"
        values = (
            collected_keys
            if can_broadcast
            else lookup_keys.select(name).distinct().limit(max_broadcast + 1).toArrow()
        )
        if len(values) <= max_broadcast:
            df = df.filter(_build_range_filter(values[name], sorted_by))
    if can_broadcast:
        return df.join(
            broadcast(
                df.sparkSession.createDataFrame(collected_keys, lookup_keys.schema)
            ),
            join_condition,
            "left_semi",
        )
    return prefilter_by_keys(df, keys).join(lookup_keys, join_condition, "left_semi")


def filter_by_any_column(
    df: DataFrame, columns: Sequence[str], values: DataFrame
) -> DataFrame:
    """Return each row once per column in `columns` that matches one of the distinct `values`, in a single scan."""
    exploded = df.withColumn("any_value", explode(array(*columns)))
    return filter_by_keys(exploded, values.toDF("any_value")).drop("any_value")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match `keys`, plus false positives at a rate equal to the bitmap's fill ratio.

    The key columns must have the same types on both sides, or equal values would hash differently.
    """
    return split_by_keys(df, keys)[0]


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see `prefilter_by_keys`) and definite non-matches, without shuffling them."""
    position = (
        f"pmod(xxhash64({', '.join(keys.columns)}), {64 * Limit.BITMAP_WORDS.of(df)})"
    )
    word_index = f"{position} DIV 64"
    bit_mask = f"shiftleft(1L, CAST({position} % 64 AS INT))"
    bitmap = broadcast(
        keys.groupBy(expr(f"{word_index} AS word_no")).agg(
            expr(f"bit_or({bit_mask}) AS word")
        )
    )
    is_set = expr(f"word_no = {word_index} AND (word & {bit_mask}) != 0")
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def split_by_any_column(
    df: DataFrame, columns: Sequence[str], values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match `values` in any of the columns and the rest, like `split_by_keys`.

    Each row appears in exactly one output. Nulls never match, and the columns must have the same type as the values.
    """

    def get_bit_exprs(column: str) -> tuple[str, str]:
        position = f"pmod(xxhash64({column}), {64 * Limit.BITMAP_WORDS.of(df)})"
        return f"{position} DIV 64", f"shiftleft(1L, CAST({position} % 64 AS INT))"

    word_index, bit_mask = get_bit_exprs(*values.columns)
    bitmap = broadcast(
        values.groupBy(expr(f"{word_index} AS word_no")).agg(
            expr(f"bit_or({bit_mask}) AS word")
        )
    )
    flagged = df.withColumn("suspect", lit(False))
    for column in columns:
        word_index, bit_mask = get_bit_exprs(column)
        is_set = expr(
            f"word_no = {word_index} AND (word & {bit_mask}) != 0 AND {column} IS NOT NULL"
        )
        flagged = flagged.join(bitmap, is_set, "left").selectExpr(
            *df.columns, "suspect OR word IS NOT NULL AS suspect"
        )
    return flagged.filter("suspect").drop("suspect"), flagged.filter(
        "NOT suspect"
    ).drop("suspect")


def _build_range_filter(key_values: pa.ChunkedArray, column: str) -> Column:
    """Build a predicate that covers all key values with at most `_MAX_RANGES` ranges, excluding the widest gaps."""
    values = np.unique(key_values.drop_null().to_numpy())
    literal_template = "DATE '{}'" if values.dtype.kind == "M" else "{}L"
    runs = np.split(values, np.sort(np.argsort(np.diff(values))[1 - _MAX_RANGES :]) + 1)
    ranges = [
        f"{column} BETWEEN {literal_template.format(run[0])} AND {literal_template.format(run[-1])}"
        for run in runs
        if len(run)
    ]
    return expr(
        " OR ".join(
            [*ranges, f"{column} IS NULL" if key_values.null_count else "false"]
        )
    )
