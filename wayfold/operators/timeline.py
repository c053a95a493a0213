"""Skew-aware window operations that avoid processing a hot key in a single task.

Regular keys use one shuffle and plain window functions. A hot key's rows are range-partitioned into slices of
roughly equal size: windows run within each slice, and the window over the whole key sees one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, last, lead, lit, spark_partition_id

from wayfold.limits import Limit
from wayfold.operators.skew import find_hot_keys, get_shuffle_partitions
from wayfold.sources.workspace import materialize


class Timeline:
    """Ordered window operations for keys whose rows fit in a single task. Nulls sort first."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]) -> None:
        self.keys, self.order = list(keys), list(order_by)
        self.window = Window.partitionBy(*keys).orderBy(*order_by)
        self.so_far = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def with_previous(self, df: DataFrame, value_expr: str) -> DataFrame:
        """Add `previous`: the last non-null value of `value_expr` among the key's preceding rows.

        If every row has a value, this is equivalent to `lag`. Otherwise it acts as an as-of join from rows without
        a value to rows with one. A row with a value must not tie with any other row in the ordering.
        """
        preceding = self.window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(
            "previous", last(expr(value_expr), ignorenulls=True).over(preceding)
        )

    def with_run_number(self, df: DataFrame, label: str) -> DataFrame:
        """Add `run_no`, which starts at 0 for each key and increments whenever the non-null label changes."""
        lagged = df.withColumn("label_before", lag(label).over(self.window))
        change_count = expr(f"count_if({label} != label_before)").over(self.so_far)
        return lagged.withColumn("run_no", change_count).drop("label_before")

    def runs(
        self, df: DataFrame, labels: Sequence[str], aggregates: Mapping[str, str]
    ) -> DataFrame:
        """Collapse consecutive rows with the same first label into one row of keys, `run_no`, labels and aggregates.

        Other labels must be functionally dependent on the first. `aggregates` maps columns to `min`, `max` or `sum`,
        all of which support partial aggregation.
        """
        return self._merge_runs(self.with_run_number(df, labels[0]), labels, aggregates)

    def _merge_runs(
        self, df: DataFrame, labels: Sequence[str], aggregates: Mapping[str, str]
    ) -> DataFrame:
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregates.items()
        )
        return df.groupBy(*self.keys, "run_no", *labels).agg(*agg_exprs)


class PartitionedTimeline(Timeline):
    """A `Timeline` for hot keys of any size.

    Slices are range partitions, so they stay balanced even when all rows fall within one minute. There are fewer
    summary rows than hot keys plus shuffle partitions; they are materialized, and broadcast if small enough.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]) -> None:
        super().__init__(keys, order_by)
        self._within = Timeline([*keys, "slice"], order_by)
        self._across = Timeline(keys, ["slice"])

    def with_previous(self, df: DataFrame, value_expr: str) -> DataFrame:
        is_last_in_slice = lead(lit(False), default=True).over(self._within.window)
        sliced = materialize(
            self._within.with_previous(self._cut(df), value_expr).withColumn(
                "closes", is_last_in_slice
            )
        )
        summaries = sliced.filter("closes").selectExpr(
            *self._within.keys, f"coalesce({value_expr}, previous) AS closing"
        )
        carried_forward = self._across.with_previous(
            summaries, "closing"
        ).withColumnRenamed("previous", "inherited")
        joined = sliced.join(materialize(carried_forward), self._within.keys)
        return joined.selectExpr(
            *df.columns, "coalesce(previous, inherited) AS previous"
        )

    def with_run_number(self, df: DataFrame, label: str) -> DataFrame:
        return self._renumber(self._within.with_run_number(self._cut(df), label), label)

    def runs(
        self, df: DataFrame, labels: Sequence[str], aggregates: Mapping[str, str]
    ) -> DataFrame:
        partial_runs = self._within.runs(self._cut(df), labels, aggregates)
        return self._merge_runs(
            self._renumber(partial_runs, labels[0]), labels, aggregates
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        """Add the range partition id as `slice`. Each query resamples the bounds, so materialize before reuse."""
        num_partitions = get_shuffle_partitions(df)
        partitioned = df.repartitionByRange(num_partitions, *self.keys, *self.order)
        return partitioned.withColumn("slice", spark_partition_id()).repartitionById(
            num_partitions, "slice"
        )

    def _renumber(self, sliced: DataFrame, label: str) -> DataFrame:
        """Convert per-slice run numbers to per-key run numbers."""
        sliced = materialize(sliced)
        summaries = (
            sliced.groupBy(*self._within.keys, label)
            .agg(expr("min(run_no) AS first_run"), expr("max(run_no) AS last_run"))
            .groupBy(*self._within.keys)
            .agg(
                expr(f"min_by({label}, first_run) AS opening"),
                expr(f"max_by({label}, last_run) AS closing"),
                expr("max(last_run) AS changes"),
            )
        )
        cumulative_changes = expr("sum(changes + if(opening != previous, 1, 0))").over(
            self._across.so_far
        )
        offsets = self._across.with_previous(summaries, "closing").withColumn(
            "last_run", cumulative_changes
        )
        output_cols = [
            name for name in sliced.columns if name not in ("slice", "run_no")
        ]
        joined = sliced.join(materialize(offsets), self._within.keys)
        return joined.selectExpr(*output_cols, "last_run - changes + run_no AS run_no")


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply `transform` to regular and hot keys separately, each with the appropriate timeline, and union the results.

    Keys must be non-null, and `transform` must process each key independently. Regular keys are passed in already
    partitioned, so grouping by the keys plus other columns needs no additional shuffle.
    """
    hot_keys = find_hot_keys(df, keys, Limit.WINDOW_ROWS)
    regular_rows = (
        df if hot_keys is None else df.join(hot_keys, list(keys), "left_anti")
    )
    result = transform(regular_rows.repartition(*keys), Timeline(keys, order_by))
    if hot_keys is None:
        return result
    hot_rows = materialize(df.join(hot_keys, list(keys), "left_semi"))
    return result.unionByName(transform(hot_rows, PartitionedTimeline(keys, order_by)))
