"""Select the first, last or top N rows per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, row_number, spark_partition_id, struct

from wayfold.sources.workspace import materialize


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per group by `order_by`, with nulls sorted first. Null keys form their own group."""
    return _extreme_per_group(df, keys, order_by, F.min)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per group by `order_by`, with nulls sorted first."""
    return _extreme_per_group(df, keys, order_by, F.max)


def _extreme_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(struct(*order_by, *value_cols)).alias("kept"))
        .select(*keys, "kept.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group, with a 1-based `rank`.

    Spark also applies the limit map-side, so a hot group shuffles only `n` rows from each map task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def with_global_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `position`, a 0-based global row index, without a single-partition sort. The ordering must have no ties.

    Rows are range-partitioned and numbered within each partition; only partition sizes are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    local_rank = (
        row_number()
        .over(Window.partitionBy("range_no").orderBy(*order_by))
        .cast("bigint")
    )
    return partitioned.withColumn(
        "position", get(lit(offsets), "range_no") + local_rank - 1
    ).drop("range_no")
