"""Detect hot keys by row count and salt them to spread their rows across tasks.

Adaptive query execution splits skewed join partitions by byte size, and only when the next operator doesn't rely
on the join's partitioning. That covers most lookups, but not a lookup followed by an aggregation on the join key,
or a fan-out join, where a few megabytes under one key can account for most of the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wayfold.limits import Limit
from wayfold.sources.workspace import materialize

# Expected sample size for a key at the limit, which estimates its row count to within about 7%.
_SAMPLE_ROWS_AT_LIMIT = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, using an explicit count to prevent AQE from coalescing them."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: Limit) -> DataFrame | None:
    """Return keys whose estimated row count, `key_rows`, exceeds the limit, or `None` if there are none.

    Triggers a job that reads only the key columns. Exact counts would shuffle about as many rows as the downstream
    operation, so they are estimated from a sample. The estimates affect only partitioning, never correctness.
    A result within `Limit.BROADCAST_KEYS` gets a broadcast hint; a larger one is materialized.
    """
    fraction = min(_SAMPLE_ROWS_AT_LIMIT / limit.of(df), 1.0)
    sampled = df.selectExpr(*keys).sample(fraction, seed=0)
    key_counts = sampled.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {fraction}D) AS key_rows")
    )
    hot_keys = key_counts.filter(f"key_rows > {limit.of(df)}")
    max_broadcast = Limit.BROADCAST_KEYS.of(df)
    top_keys = hot_keys.orderBy(expr("-key_rows")).limit(max_broadcast + 1).toArrow()
    if len(top_keys) > max_broadcast:
        return materialize(hot_keys)
    return (
        broadcast(df.sparkSession.createDataFrame(top_keys, key_counts.schema))
        if len(top_keys)
        else None
    )


class KeySalter:
    """Splits hot keys into salt buckets of roughly `limit` rows to spread them across tasks.

    The input is scanned once to detect hot keys, so it should be materialized or cheap to recompute. The salter can
    then be reused on that input or any subset of it. The other side of a join is replicated once per salt bucket.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], limit: Limit = Limit.LOOKUP_ROWS
    ) -> None:
        self._keys = list(keys)
        self.hot = find_hot_keys(df, keys, limit)
        self._blocks = f"coalesce(ceil(key_rows / {limit.of(df)}), 1)"
        self.is_needed = self.hot is not None
        self._salted_keys = [*keys, "block"] if self.is_needed else self._keys

    def deal_by_day(self, df: DataFrame) -> DataFrame:
        """Assign each `date` to a partition round-robin, and hash-partition a hot date's additional salt buckets."""
        partition_expr = (
            "if(block = 0, unix_date(date), hash(date, block))"
            if self.is_needed
            else "unix_date(date)"
        )
        return (
            self.in_one_block(df)
            .repartitionById(get_shuffle_partitions(df), expr(partition_expr))
            .drop("block")
        )

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join to a lookup table with few rows per key."""
        return (
            self.in_one_block(df)
            .join(self.in_all_blocks(lookup_df), self._salted_keys, how)
            .drop("block")
        )

    def pair(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Run a salted inner join, using all shuffle partitions regardless of input size because the join fans out."""
        replicated = repartition_by_keys(self.in_all_blocks(other), *self._salted_keys)
        salted = repartition_by_keys(self.in_one_block(df), *self._salted_keys)
        return replicated.join(salted.hint("merge"), self._salted_keys).drop("block")

    def in_one_block(self, df: DataFrame) -> DataFrame:
        """Add each row's salt bucket as `block`. No-op if there are no hot keys."""
        return self._with_block(df, f"pmod(xxhash64(*), {self._blocks})")

    def in_all_blocks(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (`block`) of its key. No-op if there are no hot keys."""
        return self._with_block(df, f"explode(sequence(0, {self._blocks} - 1))")

    def _with_block(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if not self.is_needed:
            return df
        return df.join(self.hot, self._keys, "left").selectExpr(
            *df.columns, f"{salt_expr} AS block"
        )


def salted_join(skewed: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join on `keys`, salting the hot keys of `skewed`."""
    return KeySalter(skewed, keys, Limit.PAIRING_ROWS).pair(skewed, other)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two inputs that may both be skewed, matching each left salt bucket with each right one."""
    salter = KeySalter(right, keys, Limit.PAIRING_ROWS)
    if not salter.is_needed:
        return salted_join(left, right, keys)
    sides = (
        df.withColumnRenamed("block", "tile")
        for df in (salter.in_all_blocks(left), salter.in_one_block(right))
    )
    return salted_join(*sides, [*keys, "tile"]).drop("tile")
